"""Starling: review-site analytics on Spark.

Category and location search, friend-graph analytics, matrix-factorisation
recommenders, low-rank rating approximation, raw-table ingestion and a
streaming review feed, all written as DataFrame programs that Spark plans and
distributes.

Layout:

- ``sources``: declared schemas, table readers and single-file sinks.
- ``functions``: column expressions (list splitting, keyed hashing, tokens).
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end jobs that read a folder of tables.
- ``streaming``: Structured Streaming jobs over the review feed.
"""

__version__ = "0.1.0"
