"""rentscope: short-term-rental market analytics on Spark.

The package reads raw listing, calendar and review deliveries, cleans them,
derives occupancy, estimated revenue and a rule-based investment score per
listing, loads a star schema with reporting views, and answers market
questions (neighbourhood performance, seasonality, host portfolios, data
quality, streaming ingest and simple models) as composable DataFrame
transformations.

Layout:

* ``sources``   - reading raw tables bound by column name, CSV, sinks.
* ``functions`` - column expressions: money and date parsing, rounding,
  score bands.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole jobs and one function per named query taking
  ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
