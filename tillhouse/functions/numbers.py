"""Parse numbers and booleans from strings. Values that are unparseable or overflow the target type become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import SPACE, full_match, strip, anchor_pattern

# The product of two values of this type fits Spark's 38-digit precision, so multiplying parsed amounts is exact.
AMOUNT_TYPE = "decimal(18,6)"

NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_WITHOUT_EXPONENT = r"[+-]?[0-9]++(?:\.[0-9]++)?"
# Values that are zero in any decimal type: zero itself, and numbers whose negative exponent far exceeds their length.
_UNDERFLOW_PATTERNS = (
    f"[0-9.]{{1,{10**digits // 2}}}+[eE]-0*+[0-9]{{{digits + 1},}}"
    for digits in range(2, 10)
)
_ZERO_OR_UNDERFLOW_PATTERN = "|".join(["[0.]++[eE].*", *_UNDERFLOW_PATTERNS])
_OVERFLOW_PATTERN = r"[0-9.]++(?<overflow>[eE])\+?0*+[0-9]{10,}"
# Matches each digit beyond a bigint's 19 significant digits. `before` captures the text since the previous match.
_EXCESS_DIGIT_PATTERN = r"(?<before>\A[+-]?[0.]*+(?:[0-9]\.?+){19}|\G(?!\A)\.?+)[0-9]"

# Accepted boolean tokens, in English and German.
TRUE_TOKENS = ("true", "t", "yes", "y", "1", "ja")
FALSE_TOKENS = ("false", "f", "no", "n", "0", "nein")


def _normalize_notation(text: Column) -> Column:
    """Normalize '1.234,56 €' and 'EUR 1,234.56' to '1234.56', treating the last separator as the decimal point.

    Non-numeric input returns null or an empty string, both of which cast to null.
    """
    without_currency = strip(F.replace(F.replace(text, F.lit("€")), F.lit("EUR")))
    has_decimal_comma = text.rlike(r",[^.,]*+\z")
    normalized = F.when(
        has_decimal_comma, F.translate(without_currency, ",.", ".")
    ).otherwise(F.replace(without_currency, F.lit(",")))
    return F.when(
        text.rlike("[0-9]"),
        F.regexp_extract(normalized, anchor_pattern(NUMBER_PATTERN), 0),
    )


def _safe_cast_decimal(number: Column, kind: str) -> Column:
    """Cast to a decimal type, first rewriting extreme exponents that would make the cast hang or fail.

    Underflow becomes '0', and overflow becomes '0e', which casts to null.
    """
    extreme_pattern = anchor_pattern(
        f" *+[+-]?(?:{_ZERO_OR_UNDERFLOW_PATTERN}|{_OVERFLOW_PATTERN}) *+"
    )
    return F.regexp_replace(number, extreme_pattern, "0${overflow}").try_cast(kind)


def parse_amount(text: Column) -> Column:
    """Parse a number in German or English notation with an optional euro sign or code, rounding half up to six places."""
    fallback = _safe_cast_decimal(_normalize_notation(text), AMOUNT_TYPE)
    return F.when(
        full_match(text, _WITHOUT_EXPONENT), text.try_cast(AMOUNT_TYPE)
    ).otherwise(fallback)


def parse_integer(text: Column, kind: str = "bigint") -> Column:
    """Parse the same formats as `parse_amount` and truncate toward zero, so '7', '007' and '7.0' all return 7."""
    # Zero the excess digits so that the decimal cast cannot round up.
    truncated = F.regexp_replace(
        _normalize_notation(text), _EXCESS_DIGIT_PATTERN, "${before}0"
    )
    fallback = _safe_cast_decimal(truncated, "decimal(38,19)").try_cast("bigint")
    return (
        F.when(full_match(text, "[0-9]{1,18}"), text.cast("bigint"))
        .otherwise(fallback)
        .try_cast(kind)
    )


def parse_switch(text: Column) -> Column:
    """Parse a boolean token, ignoring case and surrounding whitespace. Return null for any other value."""

    def matches_any(tokens: tuple[str, ...]) -> Column:
        return full_match(text, f"{SPACE}*+(?i:{'|'.join(tokens)}){SPACE}*+")

    return F.when(matches_any(FALSE_TOKENS), False).when(matches_any(TRUE_TOKENS), True)


def strict_number(text: Column, kind: str = "double") -> Column:
    """Parse a numeric literal, allowing surrounding spaces but no locale or currency formatting."""
    number = F.when(full_match(text, f" *+{NUMBER_PATTERN} *+"), text)
    return (
        number.try_cast(kind) if kind == "double" else _safe_cast_decimal(number, kind)
    )
