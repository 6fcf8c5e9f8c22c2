"""Words of a text as column expressions; words are separated by ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
_SPLIT = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, _SPLIT)).otherwise(F.array().cast("array<string>"))


def count_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it inside a lambda."""
    return F.transform(F.array(value), use)[0]
