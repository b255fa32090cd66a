"""Content hashes for source records and identifier patterns for sales."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import full_match
from tillhouse.schema import DELIVERED_FIELDS

# Expected formats of a transaction id and an invoice number.
UUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"
INVOICE_PATTERN = "INV-[0-9]+"

_UNIT_SEPARATOR = "\x1f"


def content_hash() -> Column:
    """Return the SHA-256 hash of a record's source fields, treating null as empty. Ingestion metadata is excluded."""
    return F.sha2(_concat_fields(), 256)


def content_digest() -> Column:
    """Return a fast 64-bit hash of the source fields. Records with the same `content_hash` have the same digest."""
    return F.xxhash64(_concat_fields())


def transaction_id_digest() -> Column:
    """Return a 64-bit hash that reads only the first field, the transaction id.

    Records with the same `content_hash` have the same digest.
    """
    return F.xxhash64(
        F.substring_index(
            F.coalesce(DELIVERED_FIELDS[0], F.lit("")), _UNIT_SEPARATOR, 1
        )
    )


def _concat_fields() -> Column:
    return F.array_join(
        F.array(*DELIVERED_FIELDS), _UNIT_SEPARATOR, null_replacement=""
    )


def is_uuid(text: Column) -> Column:
    return full_match(text, UUID_PATTERN)
