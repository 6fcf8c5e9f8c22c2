"""Tokens in place of card numbers and SSNs, for tables that analysts may see.

A token is a keyed hash (HMAC-SHA-256) of the value.  Equal values have equal
tokens in every table and run with the same secret, so cards and customers can
still be followed and joined, but without the secret nobody can test which
value gives a token, though all card numbers can be listed.  Its first 128 bits
are enough to tell all values apart, and as 22 characters they take little room:
tokens do not compress, and are most of a masked table.

The secret comes from the environment and goes to the tasks inside the function
that they run: it is no part of a query plan, which is logged.
"""

from __future__ import annotations

import hmac
import os
from base64 import urlsafe_b64encode
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENV_SECRET = "CARDFLOW_MASKING_SECRET"


def masking_secret() -> bytes:
    secret = os.environ.get(ENV_SECRET)
    if not secret:
        raise RuntimeError(f"set {ENV_SECRET} to mask card numbers and SSNs")
    return secret.encode()


def tokens(secret: bytes, kind: str) -> Callable[[str], Column]:
    """A function from a column to its tokens; NULL stays NULL.  A card and an SSN of equal digits differ by ``kind``."""

    def of_values(values: pd.Series) -> pd.Series:
        digest = lambda x: hmac.digest(secret, f"{kind}:{x}".encode(), "sha256")[:16]
        token = lambda x: None if x is None else urlsafe_b64encode(digest(x)).decode().rstrip("=")
        return values.map({x: token(x) for x in values.unique()})

    masked = F.pandas_udf(of_values, "string")
    return lambda c: masked(F.col(c).cast("string"))


def masked_transactions(credit: DataFrame, secret: bytes) -> DataFrame:
    """The curated transactions with CARD_TOKEN and CUSTOMER_TOKEN in place of card number and SSN."""
    return credit.select(
        "TRANSACTION_ID",
        tokens(secret, "card")("CREDIT_CARD_NO").alias("CARD_TOKEN"),
        tokens(secret, "customer")("CUST_SSN").alias("CUSTOMER_TOKEN"),
        "BRANCH_CODE", "TRANSACTION_TYPE", "TRANSACTION_VALUE", "TIMEID", "RECEIVED_AT",
    )


def masked_customers(customer: DataFrame, secret: bytes) -> DataFrame:
    """The curated customers with tokens and, of their other details, only where they live."""
    return customer.select(
        tokens(secret, "card")("CREDIT_CARD_NO").alias("CARD_TOKEN"),
        tokens(secret, "customer")("SSN").alias("CUSTOMER_TOKEN"),
        "CUST_CITY", "CUST_STATE", "CUST_COUNTRY", "CUST_ZIP",
    )
