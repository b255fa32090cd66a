"""Test that block-based CSV parsing matches a sequential read with Python's csv module."""

import csv
import io
import random

import pytest

from tests.awkward import generate_edge_case_records, to_csv_text, to_feed_lines
from tests.support import make_df, make_record, collect_sorted_rows
from tillhouse.schema import DELIVERED_FIELDS, FEED_LINES
from tillhouse.sources import csv_records
from tillhouse.sources import delivery as deliveries
from tillhouse.sources.delivery import Delivery
from tillhouse.sources.scratch import materialize

HEADER = ",".join(DELIVERED_FIELDS)
RECORDS = generate_edge_case_records(random.Random(6), 120)

# Synthetic files with deliberately irregular formatting.
ACCEPTED_FILES = {
    "plain ü+1.csv": to_csv_text(RECORDS[:60]),
    "quoted.csv": to_csv_text(
        RECORDS[60:], [*reversed(DELIVERED_FIELDS), "two\nlines"], quoting=csv.QUOTE_ALL
    ),
    "crlf.csv": to_csv_text(RECORDS[:40], lineterminator="\r\n") + "\r\n",
    "ragged.csv": f'{HEADER}\n\n,,\n" ",""\nshort,one\n{"x," * 50}\n{"," * 45}surplus\n"\n\n"\nlast',
    "quotes.csv": f'{HEADER}\n12" pot,a\nb,"""\n""\n\n"",""\n",c\n"d\n","\ne"\n5"x7",f\n"back\\",g\n',
    "repeated.csv": f"quantity, {HEADER}\nignored,{'1,' * 37}1\n",
}
REJECTED_FILES = {
    "empty.csv": "",
    "header_only.csv": f"{HEADER},note\n ,\t,\n",
    "incomplete.csv": to_csv_text(
        [make_record(1)], ["Transaction_ID", *DELIVERED_FIELDS[2:], "till"]
    ),
}


def parse_with_python(files: dict[str, str]) -> list[tuple]:
    rows = []
    for name, text in sorted(files.items()):
        header, *data_rows = csv.reader(io.StringIO(text, newline=""))
        for record_no, values in enumerate(data_rows, 2):
            record = dict(zip(map(str.strip, header), values + [""] * len(header)))
            if "".join(values).strip():
                rows.append(
                    (
                        name,
                        record_no,
                        *(record[field] or None for field in DELIVERED_FIELDS),
                    )
                )
    return rows


def assert_read_correctly(delivery: Delivery) -> None:
    assert collect_sorted_rows(delivery.records()) == parse_with_python(ACCEPTED_FILES)
    rejected_df = delivery.files().filter("NOT accepted")
    assert collect_sorted_rows(
        rejected_df, "source_file", "verdict", "missing_columns", "unexpected_columns"
    ) == [
        ("empty.csv", "EMPTY_FILE", None, None),
        ("header_only.csv", "NO_DATA_ROWS", "", "note"),
        (
            "incomplete.csv",
            "MISSING_COLUMNS",
            "transaction_id,invoice_number",
            "Transaction_ID,till",
        ),
    ]


@pytest.mark.parametrize("lines_per_block", [1, 3, 10_000])
def test_parsing_is_independent_of_block_boundaries(spark, lines_per_block):
    lines_df = make_df(
        spark, FEED_LINES, to_feed_lines(ACCEPTED_FILES | REJECTED_FILES)
    ).repartition(4)
    assert_read_correctly(Delivery.from_lines(lines_df, "lines", lines_per_block))


def test_parses_random_combinations_of_quotes_and_line_breaks(spark):
    rng = random.Random(8)
    quoted_values = ("q", "m\nn", '""\n""', "\n\n", 'a,""b""\r\n', "", ",\n,")
    tokens = [
        "a",
        " ",
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        'x"y',
        *(f',"{text}",' for text in quoted_values),
    ]
    files = {
        f"{n}.csv": f"{HEADER}\n" + "".join(rng.choices(tokens, k=rng.randrange(60)))
        for n in range(300)
    }
    delivery = Delivery.from_lines(
        make_df(spark, FEED_LINES, to_feed_lines(files)), "lines", lines_per_block=2
    )
    assert collect_sorted_rows(delivery.records()) == parse_with_python(files)


def test_reads_files_split_across_partitions(spark, tmp_path, configure, no_broadcasts):
    for name, text in (
        ACCEPTED_FILES | REJECTED_FILES | {"readme.txt": "no delivery"}
    ).items():
        (tmp_path / name).write_bytes(text.encode())
    configure("spark.sql.files.maxPartitionBytes", 5000)
    assert_read_correctly(Delivery.from_folder(spark, tmp_path))


@pytest.mark.parametrize("lines_per_block", [2, 10_000])
def test_rejects_file_with_unclosed_quote(spark, lines_per_block):
    sales_csv = to_csv_text([make_record(i) for i in range(20)])
    files = {
        "broken.csv": sales_csv.replace("Teapot", '"Teapot', 1),
        "header.csv": f'"{sales_csv}',
        "sound.csv": sales_csv,
    }
    delivery = Delivery.from_lines(
        make_df(spark, FEED_LINES, to_feed_lines(files)), "lines", lines_per_block
    )
    verdicts = collect_sorted_rows(delivery.files(), "source_file", "verdict")
    assert verdicts == [
        ("broken.csv", "UNCLOSED_QUOTE"),
        ("header.csv", "UNCLOSED_QUOTE"),
        ("sound.csv", "OK"),
    ]
    assert delivery.records().count() == 20


def test_reads_very_large_quoted_field(spark, tmp_path):
    long_name = ("x" * 9_999 + "\n") * 7_000
    (tmp_path / "export.csv").write_text(
        to_csv_text([make_record(1, product_name=long_name), make_record(2)])
    )
    lengths_df = (
        Delivery.from_folder(spark, tmp_path)
        .records()
        .selectExpr("source_line_no", "length(product_name)")
    )
    assert collect_sorted_rows(lengths_df) == [(2, 70_000_000), (3, len("Teapot"))]


def test_file_validation_does_not_materialize_text(spark, monkeypatch):
    materialized_cols = []
    for module in (csv_records, deliveries):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_cols.extend(df.columns) or materialize(df),
        )
    Delivery.from_lines(
        make_df(spark, FEED_LINES, to_feed_lines(ACCEPTED_FILES)), "lines"
    ).files()
    assert "record_no" in materialized_cols and "text" not in materialized_cols


def test_reads_single_file_with_byte_order_mark(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(to_csv_text([make_record(1)]), encoding="utf-8-sig")
    assert collect_sorted_rows(Delivery.from_folder(spark, path).records()) == [
        ("export.csv", 2, *make_record(1).values())
    ]


def test_raises_when_no_files_are_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Delivery.from_folder(spark, tmp_path / "nowhere")
