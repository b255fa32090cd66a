"""Tests for value repair, data quality flags, alias resolution and quarantine."""

import json
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.support import (
    make_df,
    with_file_lineage,
    make_raw_df,
    make_record,
    collect_sorted_rows,
    make_sale_id,
)
from tillhouse import Settings
from tillhouse.cleansing import aliases, quarantine
from tillhouse.cleansing.amounts import PARSED_AMOUNTS
from tillhouse.cleansing.staging import cleanse
from tillhouse.functions.rules import QualityFlag
from tillhouse.schema import RAW_REJECTS
from tillhouse.sources.raw import deduplicate_records


def reference_amounts(quantity, price, list_price, discount_rate, raw_total) -> tuple:
    """Compute the expected stored amounts and arithmetic flags for a sales line using exact fractions."""

    def multiply_to_cents(*factors):
        return None if None in factors else round(factors[0] * factors[1], 2)

    def to_decimal(value, precision: int, scale: int):
        if value is None:
            return None
        unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
        return (
            Decimal(unscaled if value > 0 else -unscaled).scaleb(-scale)
            if unscaled < 10**precision
            else None
        )

    null_count = [quantity, price, raw_total].count(None)
    if price is None and discount_rate is not None:
        price = multiply_to_cents(list_price, 1 - discount_rate)
    if quantity is None and price and raw_total is not None:
        quantity = round(raw_total / price)
    raw_total = multiply_to_cents(quantity, price) if raw_total is None else raw_total
    flags = QualityFlag.REPAIRED_FROM_NA * (
        [quantity, price, raw_total].count(None) < null_count
    )
    if discount_rate is not None and not 0 <= discount_rate <= 1:
        price = list_price
        discount_rate = None
        flags = flags + QualityFlag.DISCOUNT_OUT_OF_RANGE
    total = multiply_to_cents(quantity, price)
    flags += QualityFlag.TOTAL_MISMATCH * (
        None not in (total, raw_total) and abs(total - raw_total) > Fraction(1, 100)
    )
    flags += QualityFlag.QUANTITY_OUTLIER * (
        (quantity or 0) > 20
    ) + QualityFlag.NEGATIVE_QTY_COMPLETED * ((quantity or 0) < 0)
    units = (
        int(quantity)
        if quantity is not None and -(2**31) <= int(quantity) < 2**31
        else None
    )
    amounts = (
        to_decimal(value, 14, 2)
        for value in (raw_total, total, multiply_to_cents(total, Fraction(19, 100)))
    )
    return (
        units,
        to_decimal(price, 12, 2),
        to_decimal(discount_rate, 6, 4),
        *amounts,
        flags,
    )


def test_amounts_match_exact_arithmetic(spark):
    rng = random.Random(2)
    edge_cases = (
        None,
        None,
        None,
        "0",
        "1",
        "2",
        "-2.5",
        "0.5",
        "0.005",
        "0.000001",
        "0.071429",
        "0.07",
        "999999999999",
    )

    def generate_amount() -> str | None:
        return rng.choice(
            (
                *edge_cases,
                str(Decimal(rng.randint(-(10**7), 10**9)).scaleb(-rng.randrange(7))),
            )
        )

    lines = [{name: generate_amount() for name in PARSED_AMOUNTS} for _ in range(4000)]
    records = with_file_lineage(
        "a.csv", *(make_record(1, discount_applied=None, **line) for line in lines)
    )
    columns = (
        "quantity",
        "unit_price",
        "discount_rate",
        "total_amount_raw",
        "total_amount",
        "tax_amount",
        "dq_flags",
    )
    actual = collect_sorted_rows(
        cleanse(make_raw_df(spark, records).repartition(2)), "source_line_no", *columns
    )
    for line, (_, *result) in zip(lines, actual, strict=True):
        assert tuple(result) == reference_amounts(
            *(text and Fraction(text) for text in line.values())
        ), line


def test_each_defect_sets_only_its_quality_flag(spark):
    # The corrupted values and the email address are synthetic test data.
    cases = [
        ({}, 0),
        ({"total_amount": "18.01"}, 0),
        ({"total_amount": "18.02"}, QualityFlag.TOTAL_MISMATCH),
        ({"quantity": "20.5", "total_amount": "184.50"}, QualityFlag.QUANTITY_OUTLIER),
        (
            {"discount_rate": "1.5", "discount_applied": "no", "total_amount": "20"},
            QualityFlag.DISCOUNT_OUT_OF_RANGE,
        ),
        ({"quantity": "-2", "total_amount": "-18"}, QualityFlag.NEGATIVE_QTY_COMPLETED),
        (
            {"quantity": "-2", "total_amount": "-18", "transaction_status": "returned"},
            0,
        ),
        ({"store_id": "6.0"}, QualityFlag.PLACEHOLDER_STORE),
        ({"district_id": "99"}, QualityFlag.PLACEHOLDER_STORE),
        ({"unit_price": "N/A"}, QualityFlag.REPAIRED_FROM_NA),
        ({"customer_id": None}, QualityFlag.MISSING_CUSTOMER),
        ({"discount_applied": "nein"}, QualityFlag.DISCOUNT_FLAG_CONFLICT),
        ({"transaction_id": "SHORTID001"}, QualityFlag.NON_UUID_TRANSACTION_ID),
        ({"customer_email": "ada#mail.example"}, QualityFlag.UNPARSEABLE_EMAIL_DOMAIN),
    ]
    sales_df = cleanse(
        make_raw_df(
            spark,
            with_file_lineage(
                "a.csv", *(make_record(1, **fields) for fields, _ in cases)
            ),
        )
    )
    assert [
        flags
        for _, flags in collect_sorted_rows(sales_df, "source_line_no", "dq_flags")
    ] == [flag for _, flag in cases]


def test_settings_control_flags_tax_and_pseudonymization(spark):
    settings = Settings(
        quantity_outlier_threshold=1,
        pseudonymize_customers=True,
        tax_rate=Decimal("0.07"),
        placeholder_store_ids=(),
    )
    sale = cleanse(
        make_raw_df(spark, with_file_lineage("a.csv", make_record(1, store_id="6"))),
        settings,
    ).first()
    assert (sale.dq_flags, sale.tax_amount) == (
        QualityFlag.QUANTITY_OUTLIER,
        Decimal("1.26"),
    )
    assert sale.customer_name.startswith("CUST-")
    assert "testperson" not in str(sale).lower()


@pytest.mark.parametrize(
    ("names", "winner"),
    [
        (["Long name", "CW", " CW "], "CW"),
        (["CW", "Clay Works"], "Clay Works"),
        (["BB", "AA", "n/a", "n/a"], "BB"),
    ],
)
def test_selects_canonical_value_by_frequency_then_length_then_first_seen(
    spark, names, winner
):
    raw_df = make_raw_df(
        spark,
        with_file_lineage(
            "a.csv",
            *(make_record(n, supplier_name=name) for n, name in enumerate(names)),
        ),
    )
    assert collect_sorted_rows(
        aliases.summarize_votes(aliases.count_votes(raw_df, ["supplier_id"])),
        "canonical_value",
    ) == [(winner,)]


def test_rejects_include_reason_and_full_payload(spark):
    invalid_records = [
        make_record(
            1,
            transaction_date="30.02.2026",
            product_id=None,
            store_name=' "Café"\n',
            promotion_name="",
        ),
        make_record(2, product_id="P-2", store_id=None),
        make_record(3, transaction_status="?"),
    ]
    duplicate_key_record = make_record(3, quantity="5")
    files = with_file_lineage(
        "a.csv", *invalid_records, make_record(3), duplicate_key_record
    ), with_file_lineage("b.csv", make_record(3, quantity="6"))
    rejects_df = quarantine.rejects(deduplicate_records(make_raw_df(spark, *files)))
    actual = collect_sorted_rows(rejects_df, "reason_detail", "reason_code", "payload")
    assert [row[:2] for row in actual] == [
        ("line 2: transaction_date, product_id not usable", "UNPARSEABLE_DATE"),
        ("line 3: product_id, store_id not usable", "MISSING_MANDATORY_KEY"),
        ("line 4: transaction_status not usable", "MISSING_REQUIRED_ATTRIBUTE"),
        ("line 6: transaction_id already used in line 5", "DUPLICATE_KEY"),
    ]
    assert [json.loads(row[2]) for row in actual] == [
        *invalid_records,
        duplicate_key_record,
    ]


def test_revalidate_accepts_only_json_object_payloads(spark):
    valid = json.dumps(make_record(1))
    # Synthetic payloads that are deliberately malformed.
    malformed = [
        None,
        "",
        "null",
        f"[{valid}]",
        valid[:-1],
        f"{valid} and more",
        valid.replace('"', "'"),
        valid + valid,
    ]
    rejects = [
        {"reject_id": reject_id, "payload": payload}
        for reject_id, payload in enumerate([valid, *malformed])
    ]
    outcomes = collect_sorted_rows(
        quarantine.revalidate(make_df(spark, RAW_REJECTS, rejects)),
        "outcome",
        "transaction_id",
    )
    assert outcomes == [("RECOVERED", make_sale_id(1))] + [
        ("UNREADABLE_PAYLOAD", None)
    ] * len(malformed)
