"""Business reports on the mart. Each takes a SparkSession and a warehouse location.

Where possible, the fact table is aggregated by key before it is joined to a dimension. Joins then process one row per
dimension member, which avoids data skew from hot keys such as a best-selling product or a busy store.
"""
