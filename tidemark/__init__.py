"""tidemark: point-in-time rate joins, spend in GBP and JSON nesting on Spark.

The package is a set of plain functions over DataFrames:

* ``sources``   typed readers for the rate feed, transaction feed and JSON inputs
* ``functions`` column expressions (code widths, JSON key text, exact money)
* ``operators`` reusable relational building blocks: the skew-safe as-of join,
                latest-per-key, dense ids, nesting, shape checks, snapshots
* ``plans``     the jobs a data team runs: spend per user, rate tables,
                quality checks, typed loads, generators and nesting jobs
* ``streaming`` the same jobs driven by Structured Streaming
"""

__version__ = "0.1.0"
