"""Distributed parsing of physical CSV lines into records, without requiring one task to read a whole file.

A quoted field may contain line breaks, so whether a line starts a record depends on all preceding lines. Spark's
multiline CSV reader therefore reads each file in a single task, and it does not number records. This module evaluates
each block of lines for both initial quote states: outside and inside quotes. A pass over one summary row per block
then resolves each block's actual initial state and record offset. This shuffles only a few flags per line, never the
line text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import SPACE, full_match
from tillhouse.sources.scratch import materialize

_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
# A quote is special only at the start of a field, so an inch mark in an unquoted name is treated as a literal.
_FIELD = f'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_ENDS_INSIDE_QUOTES = f'(?:{_FIELD},)*+"{_QUOTED_TEXT}'
_BLANK_FIELD = f'(?:"{SPACE}*+")?+{SPACE}*+'
_BLANK_LINE = f'(?:{_BLANK_FIELD},)*+(?:{_BLANK_FIELD}|"{SPACE}*+)'

_BLOCK = ["source_file", "block"]
_LINE = [*_BLOCK, "position"]


def mark_record_boundaries(lines: DataFrame) -> DataFrame:
    """Compute `record_no` and the `has_content`, `is_fragment` and `stays_open` flags for each line.

    `lines` must contain `source_file` and `text`, plus `block` and `position` to order lines within a file.
    `is_fragment` marks lines of a multiline record, and `stays_open` marks lines that end inside quotes. A file has an
    unterminated quote if and only if `stays_open` is true for its last line.
    """
    text = F.col("text")
    has_quote = text.contains('"')
    quote_prefixed = F.concat(F.lit('"'), text)
    line_flags = lines.select(
        *_LINE,
        (has_quote & full_match(text, _ENDS_INSIDE_QUOTES)).alias("from_outside"),
        (~has_quote | full_match(quote_prefixed, _ENDS_INSIDE_QUOTES)).alias(
            "from_inside"
        ),
        full_match(text, _BLANK_LINE).alias("blank_from_outside"),
        full_match(quote_prefixed, _BLANK_LINE).alias("blank_from_inside"),
    )
    line_states = materialize(_accumulate_quote_states(line_flags, _BLOCK, "position"))
    block_window = Window.partitionBy(*_BLOCK).orderBy("position")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    ends_in_quotes = F.when(F.col("starts_inside"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    starts_in_quotes = F.coalesce(
        F.lag(ends_in_quotes).over(block_window), "starts_inside"
    )
    return line_states.join(_compute_block_start_states(line_states), _BLOCK).select(
        *_LINE,
        (
            F.col("records_before")
            + F.count_if(~ends_in_quotes).over(preceding_window)
            + 1
        ).alias("record_no"),
        (
            ~F.when(starts_in_quotes, F.col("blank_from_inside")).otherwise(
                F.col("blank_from_outside")
            )
        ).alias("has_content"),
        (ends_in_quotes | starts_in_quotes).alias("is_fragment"),
        ends_in_quotes.alias("stays_open"),
    )


def assemble_records(lines: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Assemble the selected lines into records with `source_file`, `record_no`, `text` and `has_content`.

    `boundaries` holds the rows of `mark_record_boundaries` to assemble. Only lines of multiline records are aggregated.
    Each group is assumed to be small, so `boundaries` must exclude unterminated records.
    """
    text = F.col("text")
    without_trailing_cr = F.when(
        ~F.col("stays_open") & text.endswith("\r"), F.left(text, F.length(text) - 1)
    )

    def with_text(df: DataFrame) -> DataFrame:
        return df.join(lines, _LINE).withColumn(
            "text", without_trailing_cr.otherwise(text)
        )

    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "position", "text")))["text"],
        "\n",
    )
    grouped_fragments = with_text(boundaries.filter("is_fragment")).groupBy(
        "source_file", "record_no"
    )
    multiline_records = grouped_fragments.agg(
        record_text.alias("text"), F.bool_or("has_content").alias("has_content")
    )
    return (
        with_text(boundaries.filter("NOT is_fragment"))
        .select(*multiline_records.columns)
        .union(multiline_records)
    )


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.like('"%"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _compute_block_start_states(line_states: DataFrame) -> DataFrame:
    """Determine whether each block starts inside quotes and how many records end before it."""
    blocks = line_states.groupBy(*_BLOCK).agg(
        F.max_by("from_outside", "position").alias("from_outside"),
        F.max_by("from_inside", "position").alias("from_inside"),
        F.count_if(~F.col("from_outside")).alias("records_from_outside"),
        F.count_if(~F.col("from_inside")).alias("records_from_inside"),
    )
    file_window = Window.partitionBy("source_file").orderBy("block")
    record_count = F.when(
        F.col("starts_inside"), F.col("records_from_inside")
    ).otherwise(F.col("records_from_outside"))
    return (
        _accumulate_quote_states(blocks, ["source_file"], "block")
        .withColumn(
            "starts_inside", F.lag("from_outside", default=False).over(file_window)
        )
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
        .select(*_BLOCK, "starts_inside", "records_before")
    )


def _accumulate_quote_states(
    steps: DataFrame, partition_cols: Sequence[str], order: str
) -> DataFrame:
    """Compose the per-row state transitions `from_outside` and `from_inside` cumulatively within each partition.

    The two columns indicate whether a span of text ends inside quotes, given that it starts outside or inside them.
    Each transition preserves the state, toggles it, or resets it to a fixed value. The cumulative state is therefore
    the last reset value, inverted if an odd number of toggles followed.
    """
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    outside = F.col("from_outside")
    inside = F.col("from_inside")
    flipped = F.col("_flipped")
    last_reset = F.last(
        F.when(outside == inside, outside != flipped), ignorenulls=True
    ).over(running_window)
    return (
        steps.withColumn(
            "_flipped", F.count_if(outside & ~inside).over(running_window) % 2 == 1
        )
        .withColumn("_forced", last_reset)
        .withColumns(
            {
                "from_outside": F.coalesce("_forced", F.lit(False)) != flipped,
                "from_inside": F.coalesce("_forced", F.lit(True)) != flipped,
            }
        )
        .drop("_flipped", "_forced")
    )
