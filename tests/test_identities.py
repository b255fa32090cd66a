"""Test that arithmetic consistency checks are exact at any magnitude and decimal scale."""

import random
from decimal import Decimal, localcontext

from tests.support import (
    with_file_lineage,
    make_raw_df,
    make_record,
    collect_sorted_rows,
)
from tillhouse.profiling.numbers import arithmetic_checks

CENT = Decimal("0.01")


def outcomes(spark, *amounts: dict[str, str]) -> list[tuple]:
    raw_df = make_raw_df(
        spark,
        with_file_lineage("a.csv", *(make_record(1, **fields) for fields in amounts)),
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            raw_df.select("source_line_no", *arithmetic_checks())
        )
    ]


def test_tolerances_are_inclusive_and_exact_at_any_magnitude(spark):
    cases = [
        (
            {"total_amount": "1000000000.00", "tax_amount": "190000000.02"},
            (True, False, True),
        ),
        ({"total_amount": "18.011"}, (True, True, True)),
        ({"total_amount": "18.0110000001"}, (True, False, True)),
        (
            {
                "quantity": "2e999999999",
                "total_amount": "18e999999999",
                "tax_amount": "342e999999997",
            },
            (True,) * 3,
        ),
        (
            {"total_amount": "1e-999999999", "tax_amount": "0.02", "quantity": " -0 "},
            (True, True, True),
        ),
        (
            {"total_amount": "1e-999999999", "tax_amount": "-0.02", "quantity": "1,0"},
            (True, None, False),
        ),
    ]
    assert outcomes(spark, *(fields for fields, _ in cases)) == [
        expected for _, expected in cases
    ]


def test_checks_match_python_decimal_near_tolerance_boundaries(spark):
    rng, sales, expected = random.Random(1), [], []

    def random_decimal() -> Decimal:
        digits = rng.choice([1, 2, 3, 25])
        return Decimal(5 * rng.randrange(-(10**digits), 10**digits)).scaleb(
            rng.choice([-22, -3, -2, -1, 0, 12])
        )

    def perturb(value: Decimal, tolerance: str) -> tuple[Decimal, bool]:
        offset = Decimal(tolerance) + rng.choice([-1, 0, 1]) * Decimal(
            10
        ) ** rng.choice([-3, -40])
        return value + rng.choice([-1, 1]) * offset, offset <= Decimal(tolerance)

    with localcontext(prec=500):
        for _ in range(300):
            quantity, list_price, rate = (
                random_decimal(),
                random_decimal(),
                random_decimal(),
            )
            price, price_is_valid = perturb(
                (list_price * (1 - rate)).quantize(CENT), "0.011"
            )
            total, total_is_valid = perturb((quantity * price).quantize(CENT), "0.011")
            tax, tax_is_valid = perturb(total * Decimal("0.19"), "0.02")
            columns = (
                "quantity",
                "base_price",
                "discount_rate",
                "unit_price",
                "total_amount",
                "tax_amount",
            )
            sales.append(
                dict(
                    zip(
                        columns,
                        map(str, (quantity, list_price, rate, price, total, tax)),
                    )
                )
            )
            expected.append((price_is_valid, total_is_valid, tax_is_valid))
    assert outcomes(spark, *sales) == expected
