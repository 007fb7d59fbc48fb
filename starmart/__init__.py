"""A layered sales warehouse on Spark: CSV extracts to bronze, silver and a gold star schema."""

__version__ = "0.1.0"
