"""Helpers for referencing and comparing columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a Column, as the built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in names))


def null_safe_join_condition(left: str, right: str, join_keys: Iterable[str]) -> Column:
    """Build a null-safe equi-join condition between two aliased DataFrames."""
    conditions = (
        F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}")) for key in join_keys
    )
    return reduce(operator.and_, conditions)
