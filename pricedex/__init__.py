"""pricedex: a Spark-native warehouse and analytics library for monthly price indices.

Raw statistical exports land as CSV files or parsed lines; pricedex loads them into a
validated star schema (month and group dimensions, a fact table of index values, a
summary copy and an audit log), computes month-over-month and year-over-year change,
classifies inflation and serves the report and dashboard datasets as lazy DataFrames.
Everything is expressed with the DataFrame API so that Catalyst plans it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
