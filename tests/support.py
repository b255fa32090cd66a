"""Helpers for building small test inputs and comparing results."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import DELIVERED_FIELDS, SALES_RAW, Table

NOON = datetime(2026, 3, 2, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# A valid sales record. All people, addresses and companies are fictional.
_VALID_RECORD_DEFAULTS = {
    "invoice_number": "INV-1",
    "transaction_date": "2026-03-02",
    "transaction_time": "10:15:00",
    "transaction_status": "Completed",
    "store_id": "1",
    "store_name": "Harbour Store",
    "store_location": "Quay 1",
    "store_type": "Outlet",
    "store_size_sqm": "500",
    "district_id": "2",
    "district_name": "Old Town",
    "postal_code": "01234",
    "customer_id": "30",
    "customer_name": "Ada Testperson",
    "customer_email": "ada.testperson@mail.example",
    "customer_loyalty_status": "Gold",
    "product_id": "40",
    "product_name": "Teapot",
    "product_category": "Kitchen",
    "product_subcategory": "Pots",
    "product_brand": "Brewell",
    "product_department": "Living",
    "supplier_id": "50",
    "supplier_name": "Clay Works",
    "quantity": "2",
    "unit_price": "9.00",
    "base_price": "10.00",
    "discount_rate": "0.1",
    "discount_applied": "yes",
    "total_amount": "18.00",
    "tax_rate": "0.19",
    "tax_amount": "3.42",
    "payment_method": "Bargeld",
    "sales_staff_id": "7",
    "sales_staff_name": "Sam Tillworker",
}


def make_sale_id(sale_number: int) -> str:
    return str(uuid.UUID(int=sale_number))


def make_record(sale_number: int, **overrides: str | None) -> dict:
    """Build a raw sales record from valid defaults and the given field overrides."""
    return (
        dict.fromkeys(DELIVERED_FIELDS)
        | _VALID_RECORD_DEFAULTS
        | {"transaction_id": make_sale_id(sale_number)}
        | overrides
    )


def with_file_lineage(
    file_name: str, *records: dict, first_line: int = 2
) -> list[dict]:
    """Return the records with lineage columns for a single source file."""
    lineage = {"source_file": file_name, "ingested_at": NOON}
    return [
        record | lineage | {"source_line_no": line_no}
        for line_no, record in enumerate(records, first_line)
    ]


def make_staging_row(sale_number: int, **columns: object) -> dict:
    """Build a staging row with only the required columns and the given ones."""
    required = {
        "transaction_date": date(2025, 3, 3),
        "transaction_status": "Completed",
        "store_id": 1,
        "product_id": 1,
    }
    return (
        {"transaction_id": make_sale_id(sale_number), "dq_flags": 0}
        | required
        | columns
    )


def make_fact_row(sale_number: int, **columns: object) -> dict:
    """Build a fact row, defaulting to a completed ten-euro sale with no data quality flags."""
    keys = {
        "sale_key": sale_number,
        "date_key": 20250303,
        "store_key": 1,
        "product_key": 1,
        "customer_key": 1,
    }
    values = {
        "transaction_status": "Completed",
        "total_amount": Decimal(10),
        "dq_flags": 0,
        "loaded_at": NOON,
    }
    return {"transaction_id": make_sale_id(sale_number)} | keys | values | columns


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    def to_arrow_type(sql_type: str) -> pa.DataType:
        return _ARROW_TYPES.get(sql_type) or pa.decimal128(
            *map(int, sql_type.removeprefix("decimal(")[:-1].split(","))
        )

    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {name: to_arrow_type(sql_type) for name, sql_type in table.columns.items()}
        ),
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_raw_df(spark: SparkSession, *files: list[dict]) -> DataFrame:
    return make_df(spark, SALES_RAW, [record for file in files for record in file])


def write_tables(output_dir: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    """Write one Parquet file per table, dropping optional columns that no row populates to mimic external tables."""
    optional_columns = {"row_hash", "awaits_member", "source_file", "source_line_no"}
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        arrow_table = make_arrow_table(table, rows)
        unused_columns = [
            name
            for name in optional_columns & set(table.columns)
            if arrow_table[name].null_count == len(arrow_table) > 0
        ]
        pq.write_table(
            arrow_table.drop_columns(unused_columns),
            output_dir / f"{table.name}.parquet",
        )
    return str(output_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_nulls_first_key)


def _nulls_first_key(row: Iterable) -> list:
    return [(value is not None, value) for value in row]


def get_query_plan(df: DataFrame) -> str:
    """Return the formatted `explain` output without capturing stdout, which is shared across threads."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def run_sql(location: str | Path, statement: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(location).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def assert_matches_sql(
    df: DataFrame,
    location: str | Path,
    statement: str,
    ignored_columns: Iterable[str] = (),
) -> None:
    """Assert that column names, types and rows match the SQL result. `ignored_columns` only need to exist in `df`."""
    expected = run_sql(location, statement)
    assert sorted(df.columns) == sorted([*expected.column_names, *ignored_columns])
    actual = df.toArrow().select(expected.column_names)
    assert _normalized_types(actual) == _normalized_types(expected)
    actual_rows, expected_rows = (
        sorted(to_tuples(table), key=_nulls_first_key) for table in (actual, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows):
        if row != expected_row:
            assert row == tuple(map(_approx_if_float, expected_row))
    assert len(actual_rows) == len(expected_rows)


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value


def _normalized_types(table: pa.Table) -> dict[str, str]:
    """Map column names to type names, omitting timestamp units, time zones and list element details."""
    return {
        field.name: str(field.type).partition("[")[0].partition("<")[0]
        for field in table.schema
    }
