"""Business rule configuration for warehouse loads."""

import hashlib
from dataclasses import dataclass, field, fields
from datetime import date
from decimal import Decimal

# For development only: a known salt leaves pseudonyms open to dictionary attacks.
DEVELOPMENT_SALT = "dev-salt-change-me"


class SettingsError(ValueError):
    """Raised when a job's settings would expose or change customer pseudonyms."""


@dataclass(frozen=True)
class Settings:
    """Thresholds, privacy options and calendar range for a warehouse.

    The warehouse persists every setting except the salt. If `salt_file` is set, later jobs read the salt from it.
    """

    quantity_outlier_threshold: int = 20
    pseudonymize_customers: bool = False
    pseudonym_salt: str | None = field(default=DEVELOPMENT_SALT, repr=False)
    tax_rate: Decimal = Decimal("0.19")
    # Placeholder master records that the source system creates for sales it cannot assign to a store or district.
    placeholder_store_ids: tuple[int, ...] = (6,)
    placeholder_district_ids: tuple[int, ...] = (99,)
    calendar_start: date = date(2024, 1, 1)
    calendar_end: date = date(2026, 12, 31)
    salt_file: str | None = field(default=None, compare=False)

    def __post_init__(self) -> None:
        if self.calendar_end < self.calendar_start:
            raise ValueError("calendar_end lies before calendar_start")

    @property
    def fingerprint(self) -> str:
        """Hash of all settings except `salt_file`, used by the transform to detect stale output."""
        values = tuple(
            getattr(self, setting.name) for setting in fields(self) if setting.compare
        )
        return hashlib.sha256(repr(values).encode()).hexdigest()[:16]

    @property
    def calendar(self) -> str:
        """Calendar range as `start/end`, the only setting that affects loading staged rows."""
        return f"{self.calendar_start}/{self.calendar_end}"

    def require_salt(self) -> None:
        if self.pseudonymize_customers and self.pseudonym_salt is None:
            raise SettingsError(
                "this warehouse holds pseudonyms, and their salt is needed to stage more records"
            )


DEFAULTS = Settings()
