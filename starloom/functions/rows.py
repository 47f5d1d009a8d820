"""Expressions that combine multiple columns or conditions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all ``columns`` are non-null. Empty strings count as non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def concat_true_flags(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order; null if none is true."""
    names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.nullif(names, F.lit(""))


def row_digest(columns: Iterable[str]) -> Column:
    """Return the 32-byte SHA-256 of ``columns``, a compact grouping key for long strings.

    Nulls hash equal to each other and differently from empty strings.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))


def checksum(columns: Iterable[str]) -> Column:
    """Aggregate: compute a checksum of ``columns`` that is independent of row order."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    values = (value for name in columns for value in (F.isnull(name), F.col(name)))
    return F.sum(F.xxhash64(*values).cast("decimal(20,0)"))
