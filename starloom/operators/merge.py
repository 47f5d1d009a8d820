"""UPDATE and MERGE implemented as joins that return the resulting table contents.

Keys are compared with standard equality, so a key containing a null never matches. The target may
contain any number of duplicate keys. These operators therefore use left joins, which support
Spark's skew join optimization, rather than a full outer join, which does not.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.rows import all_not_null
from starloom.operators.combine import join_null_safe
from starloom.operators.numbering import with_surrogate_keys
from starloom.operators.prefilter import certain_misses, likely_matches
from starloom.table import Table

# Predicate on the target and incoming value structs that decides whether to update a matched row.
MatchRule = Callable[[Column, Column], Column]


def greatest_per_key(
    df: DataFrame, key: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the greatest values (compared left to right, nulls lowest).

    Rows with a null in the key may represent different entities, so only their exact duplicates are
    removed.
    """
    version = F.struct(*value_columns)
    return (
        df.groupBy(*key, F.when(~all_not_null(key), version))
        .agg(F.max(version).alias("_greatest"))
        .select(*key, "_greatest.*")
    )


def find_conflicting_keys(
    df: DataFrame, key: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the non-null keys with conflicting values, and their number of distinct ``versions``."""
    return (
        df.filter(all_not_null(key))
        .select(*key, *value_columns)
        .distinct()
        .groupBy(*key)
        .agg(F.count("*").alias("versions"))
        .filter(F.col("versions") > 1)
    )


def update_from(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    value_columns: Sequence[str],
    marks: Mapping[str, Column] | None = None,
    update_condition: MatchRule | None = None,
) -> DataFrame:
    """Overwrite ``value_columns`` in every target row that matches an update, even with nulls.

    ``updates`` must be unique by key. ``marks`` are additional columns to set on updated rows.
    """
    incoming = F.col("_incoming")
    should_update = incoming.isNotNull()
    if update_condition:
        should_update &= update_condition(F.struct(*value_columns), incoming)
    assignments = {name: incoming[name] for name in value_columns} | dict(marks or {})
    return (
        target.join(
            updates.select(*key, F.struct(*value_columns).alias("_incoming")),
            list(key),
            "left",
        )
        .withColumns(
            {
                name: F.when(should_update, value).otherwise(F.col(name))
                for name, value in assignments.items()
            }
        )
        .select(*target.columns)
    )


def detect_changes(
    table: Table,
    target: DataFrame | None,
    incoming: DataFrame,
    update_condition: MatchRule | None = None,
    unchanged_id_column: str | None = None,
) -> DataFrame:
    """Return the ``incoming`` rows that are updates or inserts, with inserts flagged ``is_new``.

    Non-null keys in ``incoming`` must be unique. The target is prefiltered to likely matches and
    deduplicated, so neither a large table nor a hot key slows down the join. ``target`` should have
    no columns beyond those needed for ``update_condition``. If it is None, all rows are inserts.

    ``unchanged_id_column`` names an optional output column. When an update applies to exactly one
    target row and that row already has the incoming values, the column holds the row's id.
    """
    if target is None:
        null_id = (
            {unchanged_id_column: F.lit(None).cast("long")}
            if unchanged_id_column
            else {}
        )
        return incoming.withColumns({"is_new": F.lit(True)} | null_id)
    key = list(table.natural_key)
    values = F.struct(*table.attributes)
    key_not_null = all_not_null(key)
    is_new = F.isnull("_stored")
    is_unique = F.count("*") == 1
    target_versions = (
        likely_matches(target, incoming, key)
        .groupBy(*target.drop(table.id_column).columns)
        .agg(F.when(is_unique, F.min(table.id_column)).alias("_id"))
        .withColumn("_stored", values)
        .drop(*table.attributes)
    )
    unchanged_id = F.when(F.col("_stored") == values, F.col("_id"))
    null_key_rows = incoming.filter(~key_not_null).withColumn("is_new", F.lit(True))
    changes = (
        incoming.filter(key_not_null)
        .join(target_versions, key, "left")
        .filter(
            is_new | update_condition(F.col("_stored"), values)
            if update_condition
            else F.lit(True)
        )
        .groupBy(*incoming.columns, is_new.alias("is_new"))
        .agg(F.when(is_unique, F.min(unchanged_id)).alias("_id"))
        .unionByName(null_key_rows, allowMissingColumns=True)
    )
    return (
        changes.withColumnRenamed("_id", unchanged_id_column)
        if unchanged_id_column
        else changes.drop("_id")
    )


def upsert(
    table: Table,
    target: DataFrame,
    changes: DataFrame,
    last_id: int,
    marks: Mapping[str, Column],
    update_condition: MatchRule | None = None,
) -> DataFrame:
    """Apply the output of ``detect_changes``: update matched rows' attributes and insert new rows.

    Inserted rows get surrogate keys above ``last_id``. The ``marks`` columns are set on inserted
    and updated rows, and all other rows are unchanged. ``target`` only needs to include the
    partitions that receive updates. Only its likely matches are shuffled.
    """
    updates = changes.filter(~F.col("is_new"))
    inserts = changes.filter("is_new").drop("is_new")
    key = table.natural_key
    candidates = likely_matches(target, updates, key)
    unmatched = certain_misses(target, updates, key)
    updated = update_from(
        candidates, updates, key, table.attributes, marks, update_condition
    ).unionByName(unmatched)
    inserted = with_surrogate_keys(
        inserts, table.id_column, last_id, identity=inserts.columns
    )
    return updated.unionByName(
        inserted.withColumns(dict(marks)).select(*target.columns)
    )


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows matching one of the distinct ``keys``, null-safely on all of its columns."""
    return join_null_safe(df, keys, keys.columns, "left_semi")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows matching none of the ``keys``; the complement of ``semi_join_keys``."""
    return join_null_safe(df, keys, keys.columns, "left_anti")


def diff_column_values(
    before: DataFrame, after: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per id and changed column, with the old and new values cast to strings."""
    value_pairs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"before.{name}").cast("string").alias("old_value"),
            F.col(f"after.{name}").cast("string").alias("new_value"),
        )
        for name in columns
    ]
    return (
        before.alias("before")
        .join(after.alias("after"), id_column)
        .select(F.col(id_column).alias("row_id"), F.inline(F.array(*value_pairs)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
