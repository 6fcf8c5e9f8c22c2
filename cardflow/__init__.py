"""Card-transaction analytics on Spark.

The package turns raw card data (customers, branches, transactions and
delivered JSON files) into a curated star schema, reports on it, and applies
batches of account-maintenance requests.  Every operator is a function from
DataFrames to DataFrames built from Spark's own operators, so the same code
runs on a laptop and on a cluster.

Layout:

* ``sources``    reading raw tables, delivered JSON lines and JDBC databases.
* ``functions``  column expressions shared by the operators (money, dates,
                 phone formats, name matching).
* ``operators``  cleaning, reports, analytics, data quality, sketches and
                 account maintenance.
* ``plans``      whole jobs that write their results (curation, loading,
                 merging, publishing, database export).
* ``streaming``  Structured Streaming versions of ingestion and running totals.
* ``entrypoints`` one function per job taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
