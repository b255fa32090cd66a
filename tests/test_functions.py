"""Test column functions against known examples and Python's standard library."""

import hashlib
import hmac
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import with_file_lineage, make_raw_df, make_record
from tillhouse.functions import labels, measures, numbers, privacy, temporal, text
from tillhouse.functions.identity import content_hash, is_uuid
from tillhouse.schema import DELIVERED_FIELDS


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected output."""

    def assert_outputs(column_fn, cases: dict) -> None:
        input_df = spark.createDataFrame(pa.table({"value": list(cases)})).repartition(
            1
        )
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases
        )

    return assert_outputs


def random_texts(alphabet: str, count: int = 500) -> set[str]:
    rng = random.Random(1)
    return {"".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(count)}


def test_clean_matches_python(check):
    def expected(value: str) -> str | None:
        normalized = " ".join(value.split())
        return None if normalized.lower() in ("", *text.NULL_TOKENS) else normalized

    values = random_texts(
        "nNaA/-?ö€\N{HERB}\N{ZERO WIDTH SPACE}\0   " + text.WHITE_SPACE, 2000
    ) | {" NONE\t", "Null"}
    check(text.clean, {None: None, **{value: expected(value) for value in values}})


def test_strip_matches_python(check):
    check(
        text.strip,
        {value: value.strip() for value in random_texts("aö" * 9 + text.WHITE_SPACE)},
    )


def test_title_case_matches_python(check):
    check(
        text.title_case,
        {value: value.title() for value in random_texts("aBöÉ'-2$\\ \t\xa0\N{HERB}語")},
    )


def test_clean_product_name_removes_copy_prefixes(check):
    cases = {
        "copy of  COPY OF Tea": "Tea",
        "Copy of ": "Copy of",
        "A copy of B": "A copy of B",
        "Copy of -": "-",
    }
    check(text.clean_product_name, cases)


def test_postal_codes_are_padded_like_zfill(check):
    codes = ("1", "8033", "80331", "803311", "-12", "+1234", "D-1", "$1", "1\\")
    check(
        text.clean_postal_code,
        {" 12 ": "00012", "-": None, **{code: code.zfill(5) for code in codes}},
    )


def test_canonical_label_normalizes_known_and_title_cases_unknown_labels(check):
    cases = {
        "EC-Karte": "EC-Karte",
        "ec\xa0 KARTE ": "EC-Karte",
        "MOBIL ZAHLUNG": "Mobile Zahlung",
        "n/a": None,
    }
    column_fn = partial(labels.canonical_label, vocabulary=labels.PAYMENT_METHODS)
    check(column_fn, cases | {"tap'n'go 2pay": "Tap'N'Go 2Pay", None: None})


def test_parse_amount(check):
    valid = {
        "1.234,56 €": "1234.56",
        "EUR\xa01,234.56": "1234.56",
        "1,234": "1.234",
        "€-.5": "-0.5",
        "+5.": "5",
        "1,5e2": "150",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "1e-400": "0",
        "1e-10000": "0",
        "1e-99999999999999999999": "0",
        "0e50": "0",
        "0." + "0" * 10_000 + "25e10001": "2.5",
        "999999999999.999999": "999999999999.999999",
    }
    malformed = (
        "1,2,3",
        "1.2.3",
        "10%",
        "NaN",
        "Infinity",
        "eur 5",
        "1 000",
        "\N{ARABIC-INDIC DIGIT THREE}",
        ".",
    )
    invalid = (*malformed, "1e12", "1e999999999", "1e2147483647", "", None)
    check(
        numbers.parse_amount,
        {key: Decimal(value) for key, value in valid.items()} | dict.fromkeys(invalid),
    )


def test_parse_integer_truncates_toward_zero(check):
    cases = {
        "007": 7,
        " 7.0": 7,
        "-3,7": -3,
        "7." + "9" * 30: 7,
        "1.25e1": 12,
        "-.5": 0,
        "P-7": None,
    }
    check(numbers.parse_integer, cases | {str(2**63 - 1): 2**63 - 1, str(2**63): None})
    check(
        partial(numbers.parse_integer, kind="int"),
        {"2147483647.9": 2**31 - 1, "2147483648": None},
    )


def test_integers_with_an_exponent_are_never_rounded_up(check):
    nines = "9" * 25
    cases = {
        f"0.{nines}e0": 0,
        f"-{nines}e-24": -9,
        f"{nines}.{nines}e-23": 99,
        f"0.000{nines}e21": 10**18 - 1,
    }
    check(
        numbers.parse_integer,
        cases
        | {"0e50": 0, "5e-10000": 0, f"9.223372036854775807{nines}e18": 2**63 - 1},
    )


def test_parse_switch_converts_boolean_strings(check):
    check(
        numbers.parse_switch,
        {" JA\t": True, "1": True, "Nein": False, "f": False, "yes no": None, "": None},
    )


def test_strict_number_rejects_nonstandard_formats(check):
    check(
        numbers.strict_number,
        {
            " 1e2 ": 100.0,
            "-.5": -0.5,
            "1,5": None,
            "\t1": None,
            "1d": None,
            "NaN": None,
        },
    )


def test_parse_date(check):
    valid = dict.fromkeys(
        ("2025-04-09", "2025-4-9", "09/04/2025", "04-09-2025", "\xa09.4.2025\n"),
        date(2025, 4, 9),
    )
    invalid = (
        "2025-02-29",
        "04/13/2025",
        "13-04-2025",
        "25-04-09",
        "0000-01-01",
        "2025/04/09",
        "2025-04-09 10:00",
    )
    edge_cases = {
        "0001-01-01": date.min,
        "1582-10-10": date(1582, 10, 10),
        "31.12.9999": date.max,
    }
    check(temporal.parse_date, valid | dict.fromkeys(invalid) | edge_cases)


def test_time_parsing_and_hour_extraction(check):
    invalid = dict.fromkeys(
        ("24:00", "10:60", "10:15:60", "10:15:00.5", "10", "10:", "010:15", None)
    )
    check(
        temporal.parse_time,
        {"9:5": "09:05:00", " 23:59:9 ": "23:59:09", "00:00:00": "00:00:00"} | invalid,
    )
    check(
        temporal.hour_of,
        {"23:00:00": 23, "9:00:00": None, "24:00:00": None, "10:00:00\n": None},
    )


def test_to_utc_date_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps = [
        datetime(2026, 1, 1, 23, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    ]
    utc_dates = (
        spark.range(1)
        .select(*(temporal.to_utc_date(F.lit(timestamp)) for timestamp in timestamps))
        .first()
    )
    assert list(utc_dates) == [timestamp.date() for timestamp in timestamps]


# The salts, names and email addresses below are synthetic test data.
@pytest.mark.parametrize("salt", ["", "pepper", "ü" * 32, "x" * 65])
def test_pseudonym_matches_hmac_sha256(check, salt):
    digest = hmac.new(salt.encode(), "jörg testperson".encode(), "sha256").hexdigest()
    name_variants = dict.fromkeys(
        ("Jörg Testperson", " JÖRG\xa0 testperson"), f"CUST-{digest[:16]}"
    )
    check(
        partial(privacy.pseudonym, salt=salt), name_variants | {"N/A": None, None: None}
    )


def test_malformed_emails_are_flagged_and_have_no_domain(check):
    parseable = {"a@Mail.Example ": "mail.example", "@ x": "x", "a@n/a": "n/a"}
    malformed, missing = ("a#mail.example", "a@b@c", "a@", "a@\xa0"), (None, "", "none")
    check(privacy.email_domain, parseable | dict.fromkeys(malformed + missing))
    check(
        privacy.email_is_broken,
        dict.fromkeys(malformed, True) | dict.fromkeys((*parseable, *missing), False),
    )


def test_is_uuid_requires_full_match(check):
    valid_uuid = "0123abcd-0123-ABCD-0123-0123456789ab"
    check(
        is_uuid,
        {
            valid_uuid: True,
            f"{valid_uuid}\n": False,
            valid_uuid.replace("-", ""): False,
        },
    )


def test_content_hash_is_sha256_of_concatenated_fields(spark):
    record = make_record(1, store_name="Müller \N{HERB}", district_name="")
    concatenated = "\x1f".join(record[name] or "" for name in DELIVERED_FIELDS)
    [actual] = (
        make_raw_df(spark, with_file_lineage("a.csv", record))
        .select(content_hash())
        .first()
    )
    assert actual == hashlib.sha256(concatenated.encode()).hexdigest()


@pytest.mark.parametrize(
    ("amount", "count", "expected"),
    [
        ("0.05", 10, "0.01"),
        ("-0.05", 10, "-0.01"),
        ("49999.99", 10_000_000, "0.00"),
        ("10.00", 3, "3.33"),
    ],
)
def test_divide_money_rounds_only_once(spark, amount, count, expected):
    df = spark.range(1).select(
        F.lit(Decimal(amount)).cast("decimal(24,2)").alias("amount"),
        F.lit(count).alias("n"),
    )
    assert df.select(measures.divide_money("amount", "n")).first()[0] == Decimal(
        expected
    )
