"""Read a delivery: a set of CSV files of sales records, each with its own header."""

from fnmatch import fnmatchcase
from functools import cached_property
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import strip
from tillhouse.operators.lookup import lookup_join
from tillhouse.schema import DELIVERED_FIELDS, FEED_LINES
from tillhouse.sources.csv_records import (
    assemble_records,
    mark_record_boundaries,
    split_fields,
    unquote,
)
from tillhouse.sources.files import FileSystem, base_name
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

FILE_PATTERN = "*.csv"
LINES_PER_BLOCK = 4096
UNCLOSED_QUOTE = "UNCLOSED_QUOTE"


class Delivery:
    """Validates each CSV file and parses the accepted files into records of unmodified string fields."""

    def __init__(self, name: str, lines: DataFrame):
        self.name = name
        self._lines = lines

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str | PathLike, pattern: str = FILE_PATTERN
    ) -> "Delivery":
        """Read the UTF-8 files in a folder, or a single file. Large files are split across tasks."""
        folder = str(folder)
        file_sizes = {
            base_name(path): size
            for path, size in FileSystem(spark, folder).sizes(folder).items()
        }
        file_names = [name for name in file_sizes if fnmatchcase(name, pattern)]
        if not file_names:
            raise FileNotFoundError(f"no {pattern} files at {folder}")
        lines = spark.read.text(folder, lineSep="\n", pathGlobFilter=pattern).select(
            F.url_decode(
                F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
            ).alias("source_file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("text"),
        )
        # Spark skips zero-byte files, so add placeholder rows to report them as empty.
        if empty_file_rows := [
            (name, 0, 0, "") for name in file_names if file_sizes[name] == 0
        ]:
            lines = lines.union(spark.createDataFrame(empty_file_rows, lines.schema))
        # Materialize to keep positions stable, since a rescan could split the files differently.
        return cls(base_name(folder), materialize(lines))

    @classmethod
    def from_lines(
        cls, lines: DataFrame, name: str, lines_per_block: int = LINES_PER_BLOCK
    ) -> "Delivery":
        """Create a delivery from a DataFrame of `source_file`, `line_no` and `line_text`."""
        block = F.call_function("div", F.col("line_no"), F.lit(lines_per_block))
        columns = (
            block.alias("block"),
            F.col("line_no").alias("position"),
            F.col("line_text").alias("text"),
        )
        return cls(name, lines.select("source_file", *columns))

    def files(self) -> DataFrame:
        """Return each file's verdict, missing and unexpected columns, and record count. Extra columns are allowed."""
        return self._headers.drop("positions")

    def records(self) -> DataFrame:
        """Return the lineage and declared string fields of each non-blank record. Empty or missing fields are null."""
        positions_df = self._headers.filter("accepted").select(
            "source_file", "positions"
        )
        unclosed_quote_df = self._headers.filter(F.col("verdict") == UNCLOSED_QUOTE)
        data_lines_df = self._outline.filter(F.col("record_no") > 1).join(
            unclosed_quote_df, "source_file", "left_anti"
        )
        records_df = assemble_records(self._lines, data_lines_df).filter("has_content")
        parsed_df = lookup_join(
            records_df,
            {"source_file": positions_df},
            spread_by="record_no",
            how="inner",
        ).withColumn("fields", split_fields(F.col("text")))

        def get_field_value(position: Column) -> Column:
            field = F.get("fields", position)
            return F.when(~field.isin("", '""'), unquote(field))

        return parsed_df.withColumn(
            "declared", F.transform("positions", get_field_value)
        ).selectExpr(
            "source_file",
            "record_no AS source_line_no",
            *(
                f"declared[{index}] AS {name}"
                for index, name in enumerate(DELIVERED_FIELDS)
            ),
        )

    @cached_property
    def _outline(self) -> DataFrame:
        return materialize(mark_record_boundaries(self._lines))

    @cached_property
    def _headers(self) -> DataFrame:
        """The columns returned by `files`, plus the index of each declared field in the file's header."""
        stats_df = _compute_file_stats(self._outline)
        unclosed_headers_df = stats_df.filter(
            F.col("ends_open") & (F.col("last_record_no") == 1)
        )
        header_lines_df = self._outline.filter(F.col("record_no") == 1).join(
            unclosed_headers_df, "source_file", "left_anti"
        )
        headers_df = assemble_records(self._lines, materialize(header_lines_df))
        header_names = F.transform(
            split_fields(F.col("text")), lambda name: strip(unquote(name))
        )
        files_df = stats_df.join(headers_df, "source_file", "left").withColumn(
            "names", header_names
        )

        actual_cols = F.col("names")
        expected_cols = F.lit(list(DELIVERED_FIELDS))
        missing_cols = F.array_except(expected_cols, actual_cols)
        unexpected_cols = F.filter(
            actual_cols, lambda name: ~F.array_contains(expected_cols, name)
        )
        is_empty = (F.col("text") == "") & (F.col("last_record_no") == 1)
        verdict = (
            F.when(is_empty, "EMPTY_FILE")
            .when(F.col("ends_open"), UNCLOSED_QUOTE)
            .when(F.size(missing_cols) > 0, "MISSING_COLUMNS")
            .when(F.col("records") > 0, "OK")
            .otherwise("NO_DATA_ROWS")
        )
        last_positions = F.transform(
            expected_cols,
            lambda name: F.size(actual_cols)
            - F.array_position(F.reverse(actual_cols), name),
        )
        return materialize(
            files_df.select(
                "source_file",
                verdict.alias("verdict"),
                (verdict == "OK").alias("accepted"),
                F.when(~is_empty, F.array_join(missing_cols, ",")).alias(
                    "missing_columns"
                ),
                F.when(~is_empty, F.array_join(unexpected_cols, ",")).alias(
                    "unexpected_columns"
                ),
                "records",
                last_positions.cast("array<int>").alias("positions"),
            )
        )


def _compute_file_stats(lines: DataFrame) -> DataFrame:
    """Aggregate marked lines per file: `last_record_no`, data `records` count and `ends_open` (unclosed quote)."""
    has_data = (F.col("record_no") > 1) & F.col("has_content")
    multiline_count = F.count_distinct(
        F.when(has_data & F.col("is_fragment"), F.col("record_no"))
    )
    return lines.groupBy("source_file").agg(
        F.max("record_no").alias("last_record_no"),
        (F.count_if(has_data & ~F.col("is_fragment")) + multiline_count).alias(
            "records"
        ),
        (F.count_if(~F.col("stays_open")) < F.max("record_no")).alias("ends_open"),
    )


def read_pending_delivery(warehouse: Warehouse) -> Delivery:
    """Read the pending CSV files from the warehouse's table of physical lines."""
    return Delivery.from_lines(warehouse.read(FEED_LINES), FEED_LINES.name)
