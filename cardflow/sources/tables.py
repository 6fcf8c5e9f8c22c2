"""Raw tables as delivered, and their schemas.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers only name the dataset; column pruning and filters are pushed into the
Parquet scan by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw transaction record (card_txns), as delivered, before cleaning.
CREDIT_FIELDS = [
    ("TRANSACTION_ID", T.LongType()),
    ("CREDIT_CARD_NO", T.StringType()),
    ("CUST_SSN", T.LongType()),
    ("BRANCH_CODE", T.LongType()),
    ("TRANSACTION_TYPE", T.StringType()),
    ("TRANSACTION_VALUE", T.DoubleType()),
    ("YEAR", T.LongType()),
    ("MONTH", T.LongType()),
    ("DAY", T.LongType()),
]
CREDIT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in CREDIT_FIELDS + [("RECEIVED_AT", T.TimestampType())]])

# Raw customer record (cardholders): one customer and one card per row.
CUSTOMER_FIELDS = [
    ("SSN", T.LongType()),
    ("CREDIT_CARD_NO", T.StringType()),
    ("FIRST_NAME", T.StringType()),
    ("MIDDLE_NAME", T.StringType()),
    ("LAST_NAME", T.StringType()),
    ("APT_NO", T.StringType()),
    ("STREET_NAME", T.StringType()),
    ("CUST_CITY", T.StringType()),
    ("CUST_STATE", T.StringType()),
    ("CUST_COUNTRY", T.StringType()),
    ("CUST_ZIP", T.StringType()),
    ("CUST_PHONE", T.LongType()),
    ("CUST_EMAIL", T.StringType()),
    ("LAST_UPDATED", T.StringType()),
]
CUSTOMER_SCHEMA = T.StructType([T.StructField(n, t) for n, t in CUSTOMER_FIELDS])

# Raw branch record (branches).
BRANCH_FIELDS = [
    ("BRANCH_CODE", T.LongType()),
    ("BRANCH_NAME", T.StringType()),
    ("BRANCH_STREET", T.StringType()),
    ("BRANCH_CITY", T.StringType()),
    ("BRANCH_STATE", T.StringType()),
    ("BRANCH_ZIP", T.LongType()),
    ("BRANCH_PHONE", T.StringType()),
    ("LAST_UPDATED", T.StringType()),
]
BRANCH_SCHEMA = T.StructType([T.StructField(n, t) for n, t in BRANCH_FIELDS])

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("FILE_NAME", T.StringType()),
        T.StructField("LINE_NO", T.LongType()),
        T.StructField("LINE", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def cardholders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cardholders")


def branches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "branches")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")
