"""Settings persisted in the warehouse, which apply to every job until they are overridden."""

from dataclasses import asdict, replace
from decimal import Decimal
from pathlib import Path

from tillhouse.schema import Table
from tillhouse.settings import DEFAULTS, Settings, SettingsError
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.warehouse import Warehouse

SETTINGS = Table(
    "settings",
    "meta",
    {
        "quantity_outlier_threshold": "bigint",
        "pseudonymize_customers": "boolean",
        "salt_file": "string",
        "tax_rate": "string",
        "placeholder_store_ids": "array<bigint>",
        "placeholder_district_ids": "array<bigint>",
        "calendar_start": "date",
        "calendar_end": "date",
    },
)


def read_salt(salt_file: str) -> str:
    return Path(salt_file).read_text().strip()


def read_stored_settings(warehouse: Warehouse) -> Settings:
    """Return the stored settings, or the defaults. With pseudonymization on, the salt is None if its file is missing."""
    if SETTINGS not in warehouse:
        return DEFAULTS
    row = warehouse.read(SETTINGS).first()
    values = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in row.asDict().items()
    }
    if row.pseudonymize_customers:
        values["pseudonym_salt"] = (
            read_salt(row.salt_file) if Path(row.salt_file or "").is_file() else None
        )
    return Settings(**values | {"tax_rate": Decimal(row.tax_rate)})


def resolve_settings(warehouse: Warehouse, requested: Settings | None) -> Settings:
    """Return the requested settings and persist them for later jobs, or fall back to the stored settings.

    Settings that disable pseudonymization on a pseudonymized warehouse are rejected until `stop_pseudonymizing` is called.
    """
    stored = read_stored_settings(warehouse)
    if requested is None:
        return stored
    if stored.pseudonymize_customers and not requested.pseudonymize_customers:
        raise SettingsError(
            "this warehouse holds pseudonyms, which these settings would replace by real names"
        )
    if _non_secret_settings(requested) != _non_secret_settings(stored):
        _save_settings(warehouse, requested)
    return requested


def stop_pseudonymizing(warehouse: Warehouse) -> None:
    """Disable pseudonymization, so that the next transform and load restore the original customer names."""
    _save_settings(
        warehouse,
        replace(
            read_stored_settings(warehouse),
            pseudonymize_customers=False,
            salt_file=None,
        ),
    )


def _non_secret_settings(settings: Settings) -> dict[str, object]:
    values = asdict(settings) | {"tax_rate": str(settings.tax_rate)}
    return {name: values[name] for name in SETTINGS.columns}


def _save_settings(warehouse: Warehouse, settings: Settings) -> None:
    warehouse.replace(
        SETTINGS,
        create_literal_df(
            warehouse.spark, SETTINGS.columns, [_non_secret_settings(settings)]
        ),
    )
