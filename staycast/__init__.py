"""Holiday-rental revenue analytics on Spark.

The package turns a booking change feed, a week calendar, weekly availability
and an accommodation master into an accommodation-by-week panel, enriches
accommodations with coast distance and elevation, trains weekly and annual
models with Spark ML, and reports on stored forecasts.

Layout:

- ``sources``   explicit table schemas, readers and table sinks
- ``functions`` reusable column expressions (country of a code, great-circle distance, ...)
- ``operators`` DataFrame -> DataFrame building blocks
- ``ml``        feature assembly, boosted-tree training and scoring
- ``streaming`` the booking feed as a Structured Streaming job
- ``plans``     end-to-end jobs that read tables from a folder and return a DataFrame
"""

__all__ = ["session"]
