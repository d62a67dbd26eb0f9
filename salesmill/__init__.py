"""Sales cleaning and analytics on Spark: builds a partitioned store and reports from dirty CSV files and messages."""

__version__ = "0.1.0"
