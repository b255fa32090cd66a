"""Post-load data quality checks, reconciliations and monitors for constraints that Parquet cannot enforce."""
