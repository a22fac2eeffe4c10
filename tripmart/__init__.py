"""tripmart: a Spark-native star-schema builder for raw taxi trip feeds.

Raw trip files land in a bronze layer; the silver layer holds a time dimension,
four code dimensions, a location dimension and a validated trip fact table.
Reports, column profiles and data-quality checks run over both layers.

Everything is a DataFrame-in, DataFrame-out function built on Spark's own
expressions, so Catalyst can prune columns, push filters into the Parquet scan
and plan partial aggregation before every shuffle.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
