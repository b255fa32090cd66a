"""Column expressions for cleaning free text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property, as a string and as a regex character class.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"

# Placeholders that POS systems send for missing values (case-insensitive).
NULL_TOKENS = ("n/a", "na", "null", "none", "-", "nan", "?")

POSTAL_CODE_WIDTH = 5

_MISSING_VALUE_PATTERN = (
    f"{SPACE}*+(?i:{'|'.join(map(re.escape, NULL_TOKENS))})?{SPACE}*+"
)
_WORD = r"[!-~\xa1-\u167f]+"
_SINGLE_SPACED_WORDS = f"(?>{_WORD}(?: {_WORD})*+)"
_UNCASED = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def anchor_pattern(pattern: str) -> str:
    """Anchor a pattern to the entire string. Avoids `$`, which also matches before a trailing line break."""
    return rf"\A(?:{pattern})\z"


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern, or null for null input."""
    return text.rlike(anchor_pattern(pattern))


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_case(text: Column) -> Column:
    """Trim and lowercase the text."""
    return F.lower(strip(text))


def collapse_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def has_value(text: Column) -> Column:
    """Return whether the text is neither blank nor a null token, or null for null input."""
    return ~full_match(text, _MISSING_VALUE_PATTERN)


def clean(text: Column) -> Column:
    """Trim and collapse whitespace, converting blank strings and null tokens to null."""
    # Fast path: most values are already clean, and checking costs a third as much as rewriting them.
    is_clean = (F.octet_length(text) > max(map(len, NULL_TOKENS))) & full_match(
        text, _SINGLE_SPACED_WORDS
    )
    return F.when(is_clean, text).when(has_value(text), collapse_whitespace(text))


def title_case(text: Column) -> Column:
    """Capitalise every run of letters: "tap'n'go 2pay" becomes "Tap'N'Go 2Pay".

    `initcap` starts a word only after a space, so one is lent to each uncased character and taken back.
    """
    spaced = F.regexp_replace(text, _UNCASED, "$0 ")
    return F.regexp_replace(F.initcap(spaced), f"({_UNCASED}) ", "$1")


def clean_product_name(text: Column) -> Column:
    """Clean the name and remove the "Copy of " prefixes added when a master record is duplicated."""
    return F.regexp_replace(clean(text), r"\A(?i:copy of )++", "")


def clean_postal_code(text: Column) -> Column:
    """Clean the postal code and restore leading zeros dropped by spreadsheets. Longer codes are not truncated."""
    code = clean(text)
    zeros = F.repeat(F.lit("0"), POSTAL_CODE_WIDTH - F.length(code))
    padded = F.regexp_replace(
        code, F.lit(r"\A(?<sign>[+-]?)"), F.concat(F.lit("${sign}"), zeros)
    )
    return F.when(full_match(text, f"[0-9]{{{POSTAL_CODE_WIDTH}}}"), text).otherwise(
        padded
    )
