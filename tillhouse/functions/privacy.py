"""Pseudonymization and masking functions that keep PII out of staging and the mart."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import (
    SPACE,
    clean,
    full_match,
    has_value,
    collapse_whitespace,
)

PSEUDONYM_PREFIX = "CUST-"
PSEUDONYM_DIGITS = 16

# Block size of SHA-256 and the two pad bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C

_ADDRESS_WITH_DOMAIN = f"[^@]*+@{SPACE}*+[^@]++"


def hmac_sha256(message: Column, key: str) -> Column:
    """Compute a hex-encoded HMAC-SHA256. Spark has no built-in, but with a constant key two nested `sha2` calls suffice."""
    key_bytes = key.encode()
    if len(key_bytes) > _BLOCK_BYTES:
        key_bytes = hashlib.sha256(key_bytes).digest()

    def padded_key(pad: int) -> Column:
        return F.lit(bytes(byte ^ pad for byte in key_bytes.ljust(_BLOCK_BYTES, b"\0")))

    inner_hash = F.unhex(
        F.sha2(F.concat(padded_key(_INNER_PAD), message.cast("binary")), 256)
    )
    return F.sha2(F.concat(padded_key(_OUTER_PAD), inner_hash), 256)


def pseudonym(name: Column, salt: str) -> Column:
    """Return a deterministic pseudonym for the name, ignoring case and extra whitespace.

    Pseudonyms generated with different salts cannot be linked.
    """
    digest = hmac_sha256(F.lower(clean(name)), salt)
    return F.concat(F.lit(PSEUDONYM_PREFIX), F.substring(digest, 1, PSEUDONYM_DIGITS))


def email_domain(address: Column) -> Column:
    """Extract the lowercase domain from an address with exactly one '@'.

    Any other input returns null, since guessing the domain could leak a name.
    """
    return F.when(
        full_match(address, _ADDRESS_WITH_DOMAIN),
        F.lower(collapse_whitespace(F.substring_index(address, "@", -1))),
    )


def email_is_broken(address: Column) -> Column:
    """Return whether an address is present but has no parseable domain. Never returns null."""
    return (
        address.isNotNull()
        & ~full_match(address, _ADDRESS_WITH_DOMAIN)
        & has_value(address)
    )


def has_one_at_sign(address: Column) -> Column:
    return full_match(address, "[^@]*+@[^@]*+")
