"""Entry points for querying delivered files and raw records. Each takes a SparkSession and a warehouse location."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.delivery import read_pending_delivery
from tillhouse.sources.raw import count_occurrences_by_hash, read_raw_records
from tillhouse.sources.warehouse import Warehouse


def csv_header_check(spark: SparkSession, location: str) -> DataFrame:
    """Validate each pending file for loading and report its missing and unexpected columns."""
    return read_pending_delivery(Warehouse(spark, location)).files().drop("records")


def csv_read_records(spark: SparkSession, location: str) -> DataFrame:
    """Parse the pending files into string columns by header name, with file name and record number."""
    return read_pending_delivery(Warehouse(spark, location)).records()


def raw_dedup_by_hash(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate raw records by content hash, returning each hash's first occurrence and occurrence count."""
    return count_occurrences_by_hash(read_raw_records(spark, location))
