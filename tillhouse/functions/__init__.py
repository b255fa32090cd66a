"""Scalar column expressions. All use built-in Spark functions; there are no Python UDFs."""
