"""tierhouse: a layered (bronze, silver, gold) retail warehouse built on Spark.

The package loads raw CRM and ERP extracts, cleanses and deduplicates them
into silver tables, publishes a star schema (customers, products, sales) as
gold, and runs quality checks, reports and incremental loads over it. Every
job is a Spark DataFrame plan; nothing is collected to the driver beyond
scalars and small, size-bounded lookup lists.

Sub-packages:

- ``functions``  column expressions (trimming, code decoding, date parsing, repairs)
- ``operators``  generic DataFrame operators (latest row per key, interval
  closing, dense surrogate keys, sketches, connected components, ...)
- ``sources``    readers and writers: raw tables, CSV extracts, landed files,
  routing, ledgers and the versioned table store
- ``plans``      the warehouse models, checks, reports and pipelines
- ``streaming``  Structured Streaming jobs for file arrival and upserts
- ``jobs``       one callable per named job, taking ``(spark, source_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
