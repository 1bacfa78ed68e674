"""menuflow: restaurant sales analytics on Spark.

Menu and order feeds arrive as deliveries. menuflow validates them, applies them
to an append-only Parquet warehouse in arrival order, normalises ingredient
lists into a dictionary and bridge, rebuilds two reporting marts and answers the
dashboard and forecasting questions asked of them. Every step is a Spark
DataFrame plan; the only Python that runs inside tasks is small per-series
model fitting.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
