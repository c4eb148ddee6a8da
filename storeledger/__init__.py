"""storeledger: a retail sales warehouse built as Spark DataFrame jobs.

The library loads delivered retail extracts (customers, products, stores and
sales lines in two layouts), types and validates them, builds a star schema
(staging views, three dimensions and a sales fact) and publishes analytics:
daily KPIs, store rankings, customer features and a family of reports,
basket analyses, models and streaming jobs over the same data.

Sub-packages:

* ``functions``  column expressions for the loading rules (null tokens,
  numbers, calendar dates).
* ``sources``    raw tables, TSV files, ingestion and table publishing.
* ``operators``  reusable relational building blocks (dimension joins,
  ranking, calendar spines, size-checked broadcasts).
* ``plans``      the warehouse datasets and reports as DataFrame functions,
  plus ``plans.jobs`` with one ``(spark, source_dir)`` entry point per job.
* ``streaming``  Structured Streaming jobs over landed sales files.
"""

__version__ = "0.1.0"
