"""airshed: air-quality readings on Apache Spark.

Loads sensor readings from a partitioned CSV archive into an append-only
table, resolves reloaded and invalid readings, and derives the presentation
tables (latest values, daily averages, weekday distributions) and the
data-quality audits, all as DataFrame operations.
"""

__version__ = "0.1.0"
