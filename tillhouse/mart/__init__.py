"""The star schema: calendar, dimensions, the sales fact table and reporting views."""
