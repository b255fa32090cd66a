"""The loads and monitors as Structured Streaming queries, writing to the same tables as the batch jobs."""
