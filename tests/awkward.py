"""Generators for a small warehouse whose tables contain the edge cases their declared constraints allow.

All names, addresses and corrupted values are synthetic test data.
"""

import csv
import io
import json
import random
from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from tests.support import (
    NOON,
    make_fact_row,
    make_record,
    make_sale_id,
    make_staging_row,
)
from tillhouse import schema
from tillhouse.mart.dimensions import CUSTOMER, PRODUCT, STORE, SUPPLIER
from tillhouse.schema import DELIVERED_FIELDS, Table

LARGE_ID = 2**40

NULL_LIKE_VALUES = (
    None,
    "",
    " ",
    "\t",
    "\xa0",
    "N/A",
    " n/a ",
    "NONE",
    "-",
    "?",
    "nan",
    "Null",
)
TEXTS = (
    *(
        "Teapot",
        "teapot",
        " Teapot\xa0",
        "Tea  pot",
        "Tea\npot",
        "Tea\r\npot",
        'Pot 12"',
        "Pots, pans",
        "back\\slash",
    ),
    *(
        "Copy of copy OF  Teapot",
        "Copy of",
        "Copy of N/A",
        "Öl",
        "\N{HERB}",
        "\N{FULLWIDTH TILDE}",
        "x" * 3000,
    ),
)
IDS = (
    "1",
    "2",
    "6",
    "99",
    "007",
    "7.0",
    "7,9",
    " 7 ",
    "7",
    "-1",
    "1e1",
    str(LARGE_ID),
    "9" * 19,
    "P-7",
    "€2",
)
AMOUNTS = (
    *(
        "0",
        "1",
        "2",
        "2.5",
        "3,5",
        "-1",
        "-0.5",
        "20",
        "20.5",
        "21",
        "0.125",
        "0.135",
        "1.005",
        "9.99",
        ".5",
        "5.",
    ),
    *(
        "1.234,56 €",
        "EUR 1,234.56",
        "1,234",
        "+3",
        "1e2",
        "1E-2",
        "1.2.3",
        "10%",
        "NaN",
        "Infinity",
        "99999.995",
    ),
)
DATES = (
    *(
        "2026-03-02",
        "2026-3-2",
        "02/03/2026",
        "03-02-2026",
        "2.3.2026",
        " 2026-03-02\t",
        "2026-02-29",
        "2024-02-29",
    ),
    *(
        "13/01/2026",
        "01/13/2026",
        "01-13-2026",
        "2023-12-31",
        "2031-01-01",
        "0000-01-01",
        "26-03-02",
        "2026-03-02\n",
    ),
)
TIMES = (
    "10:15:00",
    "9:5",
    "9:5:7",
    "23:59:59",
    "24:00:00",
    "10:60",
    " 10:15 ",
    "10:15:00.5",
    "10.15",
)
LABELS = (
    "Completed",
    "COMPLETED",
    " completed",
    "cancelled",
    "Returned",
    "ec  karte",
    "SILVER",
    "tap'n'go 2pay",
)
EMAIL_ADDRESSES = (
    "a@mail.example",
    "A@Mail.Example ",
    "b@ x.example",
    "b#mail.example",
    "c@",
    "@mail.example",
    "d@e@f",
)

_VALUES_BY_FIELD = {
    "transaction_id": (
        "SHORTID001",
        "shortid001",
        f" {make_sale_id(1)}",
        make_sale_id(10).upper(),
        f"{make_sale_id(2)}\n",
    ),
    "invoice_number": ("INV-2", "inv-2", "INV-", "INV-3 "),
    "transaction_date": DATES,
    "transaction_time": TIMES,
    "postal_code": ("123", "-12", "+1234", "123456", "D-1"),
    "customer_email": EMAIL_ADDRESSES,
    "discount_applied": ("TRUE", " ja ", "0", "Nein", "x"),
    "store_size_sqm": ("0", "-5", "0.9", "12,5", "3000000000"),
    **dict.fromkeys(
        (
            "transaction_status",
            "store_type",
            "payment_method",
            "customer_loyalty_status",
        ),
        LABELS,
    ),
    **dict.fromkeys(
        (
            "store_id",
            "district_id",
            "customer_id",
            "product_id",
            "supplier_id",
            "promotion_id",
        ),
        IDS,
    ),
    **dict.fromkeys(
        (
            "quantity",
            "unit_price",
            "base_price",
            "discount_rate",
            "total_amount",
            "tax_amount",
        ),
        AMOUNTS,
    ),
}


def generate_edge_case_records(rng: random.Random, count: int) -> list[dict]:
    """Generate records with edge-case values in many fields, including duplicate and corrected records."""
    records = []
    for _ in range(count):
        if records and rng.random() < 0.15:
            records.append(rng.choice(records))
            continue
        edge_cases = {
            name: rng.choice(_VALUES_BY_FIELD.get(name, TEXTS))
            for name in DELIVERED_FIELDS
            if rng.random() < 0.3
        }
        null_like = {
            name: rng.choice(NULL_LIKE_VALUES)
            for name in DELIVERED_FIELDS
            if rng.random() < 0.07
        }
        records.append(make_record(rng.randrange(count), **edge_cases | null_like))
    return records


def to_csv_text(
    records: Sequence[dict], header: Sequence[str] = DELIVERED_FIELDS, **dialect: object
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerows(
        [header, *([record.get(name.strip()) for name in header] for record in records)]
    )
    return buffer.getvalue()


def to_feed_lines(files: dict[str, str]) -> list[dict]:
    return [
        {"source_file": name, "line_no": line_no, "line_text": line}
        for name, text in files.items()
        for line_no, line in enumerate(text.split("\n"), 1)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    records = generate_edge_case_records(rng, 900)
    return {
        schema.SALES_RAW: _generate_raw_rows(rng, records[:700]),
        schema.FEED_LINES: to_feed_lines(_files(records[650:])),
        schema.RAW_REJECTS: _generate_reject_rows(rng, records[:60]),
        schema.SALES_CLEAN: [
            _random_staging_row(rng, number) for number in range(700, 1100)
        ],
        schema.FACT_SALES: [
            _random_fact_row(rng, number) for number in range(850, 2000)
        ],
        schema.HOLIDAYS: [
            {"holiday_date": date(year, 3, 4), "holiday_name": "Feast"}
            for year in (2025, 2030)
        ],
        **_generate_dimensions(rng),
        **_generate_run_history(rng),
    }


def _generate_raw_rows(rng: random.Random, records: Sequence[dict]) -> list[dict]:
    def make_lineage(index: int) -> dict:
        ingested_at = NOON + timedelta(hours=rng.choice((-13, 0, 11, 12, 180, 200)))
        return {
            "source_file": f"a{rng.randrange(5)}.csv",
            "source_line_no": LARGE_ID - 3 * index,
            "ingested_at": ingested_at,
        }

    return [record | make_lineage(index) for index, record in enumerate(records)]


def _files(records: Sequence[dict]) -> dict[str, str]:
    return {
        "b0.csv": to_csv_text(records[:100]) + "\n , ,\nonly,three,fields\n",
        "b1.csv": to_csv_text(
            records[80:180],
            [f" {name}" for name in reversed(DELIVERED_FIELDS)] + ["remark"],
        ),
        "b2.csv": to_csv_text(
            records[180:], lineterminator="\r\n", quoting=csv.QUOTE_ALL
        ),
        "b3.csv": "",
        "b4.csv": to_csv_text([]) + ",,\n",
        "b5.csv": to_csv_text(records[:5], DELIVERED_FIELDS[2:]),
        "b6.csv": to_csv_text(records[:100]),
    }


def _generate_reject_rows(rng: random.Random, records: Sequence[dict]) -> list[dict]:
    payloads = [
        *map(json.dumps, records),
        None,
        "",
        "{}",
        "[]",
        "[{}]",
        "null",
        "7",
        '{"a": ',
        '{"product_id": 7}',
    ]
    base_row = {"reason_code": "UNPARSEABLE_DATE", "rejected_at": NOON}
    return [
        base_row
        | {
            "reject_id": LARGE_ID + index,
            "batch_id": rng.choice((None, 1, 2, 77)),
            "payload": payload,
        }
        | {
            "row_hash": (
                rng.choice((None, "", str(rng.randrange(20))))
                if index < len(records)
                else None
            )
        }
        for index, payload in enumerate(payloads)
    ]


def _random_amount(rng: random.Random) -> Decimal | None:
    arbitrary_amount = Decimal(rng.randint(-999, 9999)) / 100
    return rng.choice(
        (None, Decimal(0), Decimal("10.00"), Decimal("10.01"), arbitrary_amount)
    )


def _random_name(rng: random.Random) -> str | None:
    return rng.choice(
        (None, "", "Unknown", "a", "B", "\N{HERB}", "\N{FULLWIDTH TILDE}")
    )


def _random_line_columns(rng: random.Random) -> dict:
    """Generate values for the columns shared by the staging and fact tables."""
    return {
        **{name: _random_amount(rng) for name in ("unit_price", "base_price")},
        **{
            name: _random_amount(rng)
            for name in ("tax_amount", "total_amount", "total_amount_raw")
        },
        **{
            name: _random_name(rng)
            for name in ("payment_method", "sales_staff_name", "promotion_name")
        },
        "transaction_status": rng.choice(
            ("Completed",) * 4 + ("Returned", "Returned", "Canceled", "completed", "")
        ),
        "transaction_time": rng.choice((None, *TIMES)),
        "quantity": rng.choice((None, 1, 1, -2, 2**31 - 1)),
        "discount_rate": rng.choice(
            (None, Decimal(0), Decimal("0.1"), Decimal("-0.1"))
        ),
        "dq_flags": rng.choice((0, 0, 0, 0, 8, 64, 512, 4096, -1, rng.randrange(2048))),
        "batch_id": rng.choice((None, 1, 2, 3, 77)),
    }


def _random_staging_row(rng: random.Random, number: int) -> dict:
    text_columns = (
        "store_name",
        "store_type",
        "customer_name",
        "email_domain",
        "loyalty_status",
        "product_name",
    )
    dates = (
        date(1899, 1, 1),
        date(1900, 1, 1),
        date(2027, 1, 1),
        *(date(2025, 3, day) for day in range(1, 8)),
    )
    return make_staging_row(
        number,
        **_random_line_columns(rng),
        **{
            name: _random_name(rng)
            for name in (*text_columns, "category", "department", "supplier_name")
        },
        transaction_date=rng.choice(dates),
        store_id=rng.choice((1, 2, 8, 9, LARGE_ID)),
        store_size_sqm=rng.choice((None, -1, 0, 40)),
        product_id=rng.choice((1, 2, LARGE_ID, rng.randrange(200))),
        supplier_id=rng.choice((None, 1, rng.randrange(200))),
        customer_id=rng.choice((None, 1, 2, LARGE_ID, rng.randrange(200))),
    )


def _random_fact_row(rng: random.Random, number: int) -> dict:
    sale_date = date(2025, 1, 20) + timedelta(
        rng.choice((0, 42, 42, 43, 100, rng.randrange(40, 70)))
    )
    keys = {
        name: rng.choice((-1, 1, 1, 2, 3, 4, 5, 7))
        for name in ("store_key", "product_key", "customer_key")
    }
    date_key = (
        rng.choice((-1, 20250230, 20231231, 0))
        if rng.random() < 0.1
        else int(f"{sale_date:%Y%m%d}")
    )
    return make_fact_row(
        number,
        **keys,
        **_random_line_columns(rng),
        sale_key=LARGE_ID + number,
        date_key=date_key,
    )


def _generate_dimensions(rng: random.Random) -> dict[Table, list[dict]]:
    """Generate members 1 to 6 per dimension, so orphan key 7 is the next surrogate key a naive load would assign."""

    def make_member(number: int) -> dict:
        required = (
            "store_name",
            "product_name",
            "supplier_name",
            "customer_name",
            "loyalty_status",
            "department",
        )
        return {
            **{
                name: _random_name(rng)
                for name in ("store_type", "district_name", "email_domain")
            },
            **{name: _random_name(rng) for name in ("category", "subcategory")},
            **{name: _random_name(rng) or "" for name in required},
            "store_size_sqm": rng.choice((None, 0, 40)),
            "is_placeholder": number == 2,
            "base_price": _random_amount(rng),
            "supplier_key": (-1, 1, 1, 2, 7, 3)[number - 1],
            **{
                "valid_from": date(2020, 1, 1),
                "valid_to": date(2021, 1, 1),
                "is_current": False,
            },
        }

    return {
        dim.table: [
            dim.unknown_member,
            *(make_member(n) | {dim.key: n, dim.id: n} for n in range(1, 7)),
        ]
        for dim in (SUPPLIER, PRODUCT, STORE, CUSTOMER)
    }


def _generate_run_history(rng: random.Random) -> dict[Table, list[dict]]:
    statuses = ("succeeded", "running", "failed: disk full", "failed", "Succeeded")
    batches = [
        {
            "batch_id": batch_id,
            "source_file": rng.choice("aab"),
            "started_at": NOON,
            "status": rng.choice(statuses),
        }
        | {
            name: rng.choice((None, 0, 5))
            for name in ("rows_extracted", "rows_staged", "rows_rejected")
        }
        for batch_id in range(1, 40)
    ]
    dq_results = [
        {
            "dq_result_id": result_id,
            "batch_id": rng.choice((None, rng.randrange(40))),
            "severity": "error",
        }
        | {
            "check_name": rng.choice("aaaAb"),
            "passed": rng.random() < 0.3,
            "observed": _random_amount(rng),
        }
        | {"checked_at": NOON + timedelta(hours=rng.randrange(20))}
        for result_id in range(200)
    ]
    return {schema.LOAD_BATCH: batches, schema.DQ_RESULT: dq_results}
