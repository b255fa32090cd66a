"""Arbitrary-precision arithmetic for the rare values that do not fit a decimal type.

A number is an array of terms, each representing `digit * 10 ** power`. Sums and products only collect terms; carry
propagation is deferred until a sign or rounded value is needed. The representation is sparse (zero digits are
omitted), so 1e999999999 is a single term.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_terms(text: Column) -> Column:
    """Parse a string that `strict_number` accepts into an array of terms."""
    mantissa = F.regexp_extract(text, "[0-9.]+", 0)
    exponent = F.coalesce(
        F.regexp_extract(text, "[eE]([+-]?[0-9]+)", 1).try_cast("decimal(30,0)"),
        F.lit(0),
    )
    leading_power = exponent + F.length(F.substring_index(mantissa, ".", 1)) - 1
    sign = F.when(F.trim(text).startswith("-"), -1).otherwise(1)
    digits = F.regexp_extract_all(mantissa, F.lit("[0-9]"), 0)
    terms = F.transform(
        digits,
        lambda digit, index: _term(leading_power - index, sign * digit.cast("int")),
    )
    return F.filter(terms, lambda term: term.digit != 0)


def constant(value: Decimal) -> Column:
    """Encode a decimal constant with only a few digits as a single-term number."""
    power = value.as_tuple().exponent
    return F.array(_term(F.lit(power), F.lit(int(value.scaleb(-power)))))


def subtract(left: Column, right: Column) -> Column:
    return F.concat(
        left, F.transform(right, lambda term: _term(term.power, -term.digit))
    )


def multiply(left: Column, right: Column) -> Column:
    def partial_product(factor: Column) -> Column:
        return F.transform(
            right,
            lambda term: _term(factor.power + term.power, factor.digit * term.digit),
        )

    return F.flatten(F.transform(left, partial_product))


def round_half_even(number: Column, scale: int) -> Column:
    """Round to `scale` decimal places using half-even (banker's) rounding."""
    last_power = F.lit(-scale)
    high_terms = F.filter(number, lambda term: term.power >= last_power)
    low_terms = F.filter(number, lambda term: term.power < last_power)
    last_digit = F.aggregate(
        high_terms,
        _long(0),
        lambda acc, term: acc + term.digit * (term.power == last_power).cast("int"),
    )

    def apply_carry(settled: Column) -> Column:
        is_odd_tie = ~settled.remainder & ((last_digit + settled.carry) % 2 != 0)
        return F.array_append(
            high_terms, _term(last_power, settled.carry - is_odd_tie.cast("int"))
        )

    rounding_terms = F.array(
        _term(last_power - 1, F.lit(5)), _term(last_power, F.lit(0))
    )
    return F.aggregate(
        F.sort_array(F.concat(low_terms, rounding_terms)),
        _initial_carry_state(),
        _propagate_carry,
        apply_carry,
    )


def is_within(number: Column, limit: Column) -> Column:
    """Return whether the number's absolute value is at most `limit`."""
    return (_sign(subtract(number, limit)) <= 0) & (_sign(F.concat(number, limit)) >= 0)


def _sign(number: Column) -> Column:
    def extract_sign(settled: Column) -> Column:
        return F.signum(2 * settled.carry + settled.remainder.cast("int"))

    return F.aggregate(
        F.sort_array(number), _initial_carry_state(), _propagate_carry, extract_sign
    )


def _propagate_carry(settled: Column, term: Column) -> Column:
    """Add the next term to the carry state.

    Invariant: the terms processed so far sum to `carry * 10 ** power`, plus less than `10 ** power` if `remainder`
    is true.
    """
    # A carry has fewer than 18 digits, so capping the shift at 18 changes neither the quotient nor the remainder flag.
    divisor = F.pow(10, F.least(term.power - settled.power, F.lit(18))).cast("long")
    remainder = F.pmod(settled.carry, divisor)
    carry = F.call_function("div", settled.carry - remainder, divisor) + term.digit
    return _carry_state(term.power, carry, settled.remainder | (remainder != 0))


def _initial_carry_state() -> Column:
    return _carry_state(F.lit(None), _long(0), F.lit(False))


def _carry_state(power: Column, carry: Column, has_remainder: Column) -> Column:
    return F.struct(
        _power(power), carry.alias("carry"), has_remainder.alias("remainder")
    )


def _term(power: Column, digit: Column) -> Column:
    return F.struct(_power(power), digit.cast("long").alias("digit"))


def _power(power: Column) -> Column:
    return power.cast("decimal(32,0)").alias("power")


def _long(value: int) -> Column:
    return F.lit(value).cast("long")
