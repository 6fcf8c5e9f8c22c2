"""Schema changes and bulk edits as DataFrame transformations.

Tables are immutable snapshots: every edit returns a new DataFrame and leaves
its input alone.  Writing the result goes to a new location (see
``cardflow.plans.snapshots``), never over the table being read.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def retype_column(df: DataFrame, name: str, dtype: T.DataType | str, max_length: int | None = None) -> DataFrame:
    """Change a column's type, as ``ALTER TABLE ... MODIFY`` does.

    With ``max_length`` the column becomes bounded text: a longer value raises
    an error when the data is processed instead of being cut silently.  A
    value that cannot be converted raises as well, since ANSI casts are strict.
    """
    converted = F.col(name).cast(dtype)
    if max_length is not None:
        too_long = F.length(converted) > max_length
        message = F.concat(F.lit(f"{name} longer than {max_length} characters: "), converted)
        converted = F.when(too_long, F.raise_error(message)).otherwise(converted)
    return df.withColumn(name, converted)


def add_column(df: DataFrame, name: str, value: Column | Any) -> DataFrame:
    """Add a last column filled from an expression or a constant."""
    return df.withColumn(name, value if isinstance(value, Column) else F.lit(value))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop several columns at once; unknown names are ignored."""
    return df.drop(*names)


def update_where(df: DataFrame, assignments: Mapping[str, Column | Any], condition: Column | None = None) -> DataFrame:
    """``UPDATE ... SET`` on all rows, or only on rows where ``condition`` holds.

    Every assignment reads the old row, as in SQL: ``SET a = b, b = a`` swaps.
    A NULL condition leaves the row alone.
    """
    new_values = {}
    for name, value in assignments.items():
        v = value if isinstance(value, Column) else F.lit(value)
        new_values[name] = v if condition is None else F.when(condition, v).otherwise(F.col(name))
    return df.withColumns(new_values)


def append_with_defaults(df: DataFrame, rows: DataFrame, defaults: Mapping[str, Any] | None = None) -> DataFrame:
    """Insert rows that name only some columns.

    Columns missing from ``rows`` take their default, else NULL, and the
    result keeps ``df``'s column order and types.
    """
    defaults = dict(defaults or {})
    present = set(rows.columns)
    filled = rows
    for field in df.schema.fields:
        if field.name not in present:
            value = defaults.get(field.name)
            filled = filled.withColumn(field.name, F.lit(value).cast(field.dataType))
    aligned = filled.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
    return df.unionByName(aligned)
