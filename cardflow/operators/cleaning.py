"""Curation of the raw tables into the star schema used by every report.

* ``customer``: the phone gets area code 516, apartment and street become one
  address, and rows over the curated length limits are set aside.
* ``branch``: the phone is formatted and the ZIP becomes an integer with a
  default.
* ``credit``: year, month and day become one text date TIMEID.

Each curation is one projection (plus a filter for customers), so Spark fuses
it with the scan and with whatever consumes it; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import branch_phone, customer_phone, street_address, timeid
from cardflow.operators.table_ops import add_column, append_with_defaults, drop_columns, retype_column, update_where

CUSTOMER_COLUMNS = [
    "CREDIT_CARD_NO",
    "CUST_CITY",
    "CUST_COUNTRY",
    "CUST_EMAIL",
    "CUST_PHONE",
    "CUST_STATE",
    "CUST_ZIP",
    "FIRST_NAME",
    "LAST_NAME",
    "LAST_UPDATED",
    "MIDDLE_NAME",
    "SSN",
    "FULL_STREET_ADDRESS",
]

BRANCH_COLUMNS = [
    "BRANCH_CODE",
    "BRANCH_NAME",
    "BRANCH_STREET",
    "BRANCH_CITY",
    "BRANCH_STATE",
    "BRANCH_ZIP",
    "BRANCH_PHONE",
    "LAST_UPDATED",
]

CREDIT_COLUMNS = [
    "TRANSACTION_ID",
    "CREDIT_CARD_NO",
    "CUST_SSN",
    "BRANCH_CODE",
    "TRANSACTION_TYPE",
    "TRANSACTION_VALUE",
    "TIMEID",
    "RECEIVED_AT",
]

# Curated length limits of the customer table.
PHONE_MAX = 14
ADDRESS_MAX = 50
# Area code put in front of the seven-digit customer phone numbers.
AREA_CODE = "516"
# Separator between apartment and street in FULL_STREET_ADDRESS.
ADDRESS_SEPARATOR = " , "
# ZIP used for branches that have none.
DEFAULT_BRANCH_ZIP = 99999


def format_customer_phone(customer: DataFrame, area_code: str = AREA_CODE) -> DataFrame:
    """CUST_PHONE as text ``(516)XXX-XXXX``; the tail takes characters 4 to 10."""
    return update_where(customer, {"CUST_PHONE": customer_phone("CUST_PHONE", area_code)})


def build_street_address(customer: DataFrame, sep: str = ADDRESS_SEPARATOR) -> DataFrame:
    """FULL_STREET_ADDRESS from APT_NO and STREET_NAME (NULL if either is), which are dropped."""
    with_address = add_column(customer, "FULL_STREET_ADDRESS", street_address("APT_NO", "STREET_NAME", sep))
    return drop_columns(with_address, "APT_NO", "STREET_NAME")


def format_branch_phone(branch: DataFrame) -> DataFrame:
    """BRANCH_PHONE as ``(XXX)XXX-XXXX``; digits past the tenth are cut."""
    return update_where(branch, {"BRANCH_PHONE": branch_phone("BRANCH_PHONE")})


def default_branch_zip(branch: DataFrame, default: int = DEFAULT_BRANCH_ZIP) -> DataFrame:
    """BRANCH_ZIP as an integer, ``default`` where it is missing; no row is added."""
    return update_where(retype_column(branch, "BRANCH_ZIP", "int"), {"BRANCH_ZIP": default}, F.col("BRANCH_ZIP").isNull())


def build_timeid(credit: DataFrame) -> DataFrame:
    """TIMEID ``yyyyMMdd`` from YEAR, MONTH and DAY, which are dropped; no calendar check."""
    return drop_columns(add_column(credit, "TIMEID", timeid("YEAR", "MONTH", "DAY")), "YEAR", "MONTH", "DAY")


def _curated_customer_frame(cardholders: DataFrame) -> DataFrame:
    """Raw rows plus the curated phone and address and a REJECT_REASON (NULL if fine)."""
    phone_long = F.length(F.col("_PHONE")) > PHONE_MAX
    address_long = F.length(F.col("_ADDRESS")) > ADDRESS_MAX
    reason = (
        F.when(phone_long & address_long, F.lit(f"CUST_PHONE over {PHONE_MAX} and address over {ADDRESS_MAX} characters"))
        .when(phone_long, F.lit(f"CUST_PHONE over {PHONE_MAX} characters"))
        .when(address_long, F.lit(f"FULL_STREET_ADDRESS over {ADDRESS_MAX} characters"))
    )
    return (
        cardholders.withColumn("_PHONE", customer_phone("CUST_PHONE", AREA_CODE))
        .withColumn("_ADDRESS", street_address("APT_NO", "STREET_NAME", ADDRESS_SEPARATOR))
        .withColumn("REJECT_REASON", reason)
    )


def clean_customers(cardholders: DataFrame) -> DataFrame:
    """Curated customers: one row per raw row that fits the length limits.

    Repeated rows are kept; nothing is trimmed or re-cased.
    """
    frame = _curated_customer_frame(cardholders).where(F.col("REJECT_REASON").isNull())
    return build_street_address(format_customer_phone(frame)).select(*CUSTOMER_COLUMNS)


def fitting_customers(cardholders: DataFrame) -> DataFrame:
    """Raw customers within the curated length limits, with all their columns."""
    return _curated_customer_frame(cardholders).where(F.col("REJECT_REASON").isNull()).select(*cardholders.columns)


def rejected_customers(cardholders: DataFrame) -> DataFrame:
    """Raw customers that break a curated length limit: the raw row and the reason."""
    frame = _curated_customer_frame(cardholders)
    return frame.where(F.col("REJECT_REASON").isNotNull()).select(*cardholders.columns, "REJECT_REASON")


def clean_branches(branches: DataFrame) -> DataFrame:
    """Curated branches: formatted phone and an integer ZIP defaulting to 99999."""
    return default_branch_zip(format_branch_phone(branches)).select(*BRANCH_COLUMNS)


def branch_zip_as_written(branches: DataFrame) -> DataFrame:
    """The legacy ZIP step as its statements run.

    The ZIP is retyped to an integer with a column default of 99999, but the
    existing NULLs stay; the one insert that names only the ZIP adds a row
    whose other columns are NULL.
    """
    retyped = retype_column(format_branch_phone(branches), "BRANCH_ZIP", "int").select(*BRANCH_COLUMNS)
    spark = branches.sparkSession
    inserted = spark.range(1).select(F.lit(DEFAULT_BRANCH_ZIP).cast("int").alias("BRANCH_ZIP"))
    return append_with_defaults(retyped, inserted)


def clean_credit(card_txns: DataFrame) -> DataFrame:
    """Curated transactions: YEAR, MONTH and DAY replaced by the text date TIMEID."""
    return build_timeid(card_txns).select(*CREDIT_COLUMNS)
