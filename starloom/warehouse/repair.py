"""Maintenance jobs that deduplicate dimensions and facts and purge unusable dimension rows."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal, utc_now
from starloom.functions.rows import all_not_null
from starloom.model import BIGINT, DIMENSIONS, F_ORDER, REVISIONS, TEXT, TIMESTAMP
from starloom.operators.combine import join_aggregated, union_all
from starloom.operators.prefilter import (
    find_duplicate_hashes,
    split_by_duplicate_hashes,
)
from starloom.session import run_concurrently
from starloom.storage.scratch import HIGH_COMPRESSION_CODEC, ScratchDir
from starloom.storage.store import Draft, Snapshot, TableStore
from starloom.table import Table, column
from starloom.warehouse.merging import Load, LoadRules

MERGED_MEMBERS = Table(
    "merged_members",
    (
        column("table_name", TEXT),
        column("removed_id", BIGINT, "A member that the last repair removed"),
        column("surviving_id", BIGINT, "The member that took over its facts"),
    ),
)
MERGED_FACTS = Table(
    "merged_facts",
    (
        column(
            "order_id", BIGINT, "A fact into which the last repair collapsed others"
        ),
        column("merged_facts", BIGINT, "How many facts it stands for, itself included"),
    ),
)
PURGED_MEMBERS = Table(
    "purged_members",
    (
        column("table_name", TEXT),
        column("member_id", BIGINT, "A member that the last purge removed"),
        column("load_dttm", TIMESTAMP, "When it had been written"),
    ),
)


def repair_duplicates(store: TableStore, stamp: datetime | None = None) -> Snapshot:
    """Deduplicate the dimensions, remap the facts' foreign keys, and deduplicate the facts.

    All tables are published atomically, and audit columns are not updated. Remapped or removed
    orders are logged as revisions at ``stamp`` (default: now) for the next mart refresh to pick up.
    """
    draft = store.draft()
    stamp = Load.begin(draft, stamp or utc_now(), "repair", LoadRules()).stamp
    draft.write(
        MERGED_MEMBERS,
        union_all(
            find_duplicate_members(table, draft.read(table))
            for table in DIMENSIONS.values()
        ),
    )
    dimension_tasks = [
        partial(_deduplicate_dimension, draft, table) for table in DIMENSIONS.values()
    ]
    run_concurrently(
        store.spark, [partial(_repair_facts, draft, stamp), *dimension_tasks]
    )
    return draft.publish()


def purge_keyless_members(store: TableStore) -> Snapshot:
    """Delete dimension rows that have a null in their natural key and no referencing facts.

    Such rows never match, so every load without validation reinserts them and no order can join to
    them. Rows whose details were erased after they had orders are kept. Reports are unaffected.
    """
    draft = store.draft()
    facts_df = draft.read(F_ORDER)
    draft.write(
        PURGED_MEMBERS,
        union_all(
            _find_purgeable_members(table, draft.read(table), facts_df)
            for table in DIMENSIONS.values()
        ),
    )
    run_concurrently(
        store.spark,
        (partial(_purge_dimension, draft, table) for table in DIMENSIONS.values()),
    )
    return draft.publish()


def find_duplicate_members(dimension: Table, dimension_df: DataFrame) -> DataFrame:
    """Map the id of each duplicate dimension row to the lowest id with the same natural key."""
    key = dimension.natural_key
    member_id = F.col(dimension.id_column)
    survivors_df = (
        dimension_df.filter(all_not_null(key))
        .groupBy(*key)
        .agg(F.min(member_id).alias("surviving_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        join_aggregated(dimension_df, survivors_df, key)
        .filter(member_id != F.col("surviving_id"))
        .select(
            F.lit(dimension.name).alias("table_name"),
            member_id.alias("removed_id"),
            "surviving_id",
        )
    )


def deduplicate_facts(facts_df: DataFrame) -> DataFrame:
    """Keep the most recently loaded fact per natural key, breaking ties by lowest id.

    ``merged_facts`` holds each group's row count. Facts without a created date are never merged.
    """
    key = F_ORDER.natural_key
    non_key_columns = F.struct(*(name for name in F_ORDER.columns if name not in key))
    sort_key = F.struct("load_dttm", F.bitwise_not("order_id"))
    return (
        facts_df.groupBy(
            *key, F.when(F.isnull("order_created_date"), F.col("order_id"))
        )
        .agg(
            F.max_by(non_key_columns, sort_key).alias("survivor"),
            F.count("*").alias("merged_facts"),
        )
        .select(*key, "survivor.*", "merged_facts")
    )


def _read_id_mapping(draft: Draft, dimension: Table) -> DataFrame:
    return (
        draft.read(MERGED_MEMBERS)
        .filter(F.col("table_name") == dimension.name)
        .select(F.col("removed_id").alias(dimension.id_column), "surviving_id")
    )


def _deduplicate_dimension(draft: Draft, dimension: Table) -> None:
    removed_df = _read_id_mapping(draft, dimension)
    draft.write(
        dimension,
        draft.read(dimension).join(removed_df, dimension.id_column, "left_anti"),
    )


def _repair_facts(draft: Draft, stamp: datetime) -> None:
    """Remap foreign keys and deduplicate, shuffling only remapped or possibly duplicate facts."""
    key = F_ORDER.natural_key
    id_and_key = F.struct(F_ORDER.id_column, *key)
    is_remapped = F.isnotnull("moved_from")
    facts_df = draft.read(F_ORDER).withColumn("moved_from", id_and_key)
    for dimension in DIMENSIONS.values():
        facts_df = (
            facts_df.join(
                _read_id_mapping(draft, dimension), dimension.id_column, "left"
            )
            .withColumn(
                dimension.id_column, F.coalesce("surviving_id", dimension.id_column)
            )
            .drop("surviving_id")
        )
    with ScratchDir(draft.spark) as scratch:
        facts_df = facts_df.withColumn("moved_from", F.nullif("moved_from", id_and_key))
        facts_df = scratch.materialize(facts_df, HIGH_COMPRESSION_CODEC)
        duplicate_hashes_df = scratch.materialize(find_duplicate_hashes(facts_df, key))
        unique_df, same_hash_df = split_by_duplicate_hashes(
            facts_df, duplicate_hashes_df, key
        )
        affected_df = scratch.materialize(
            same_hash_df.unionByName(unique_df.filter(is_remapped))
        )
        survivors_df = scratch.materialize(deduplicate_facts(affected_df))
        repaired_df = F_ORDER.conform(unique_df.filter(~is_remapped)).union(
            F_ORDER.conform(survivors_df)
        )
        before_df = affected_df.select(
            F.coalesce("moved_from", id_and_key).alias("old")
        ).select("old.*")
        revisions_df = _symmetric_difference(before_df, survivors_df).withColumn(
            "load_dttm", timestamp_literal(stamp)
        )
        run_concurrently(
            draft.spark,
            [
                partial(draft.write, F_ORDER, repaired_df, rebalance=False),
                partial(
                    draft.write,
                    MERGED_FACTS,
                    survivors_df.filter(F.col("merged_facts") > 1),
                ),
                partial(draft.append, REVISIONS, revisions_df),
            ],
        )


def _symmetric_difference(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return one row per removed fact and two per remapped fact, with its old and new keys."""
    key_columns = (F_ORDER.id_column, *F_ORDER.natural_key)
    combined_df = before_df.select(*key_columns).union(after_df.select(*key_columns))
    return combined_df.groupBy(*key_columns).count().filter(F.col("count") == 1)


def _find_purgeable_members(
    dimension: Table, dimension_df: DataFrame, facts_df: DataFrame
) -> DataFrame:
    id_column = dimension.id_column
    return (
        dimension_df.filter(~all_not_null(dimension.natural_key))
        .join(facts_df.select(id_column).distinct(), id_column, "left_anti")
        .withColumns(
            {"table_name": F.lit(dimension.name), "member_id": F.col(id_column)}
        )
        .select(*PURGED_MEMBERS.columns)
    )


def _purge_dimension(draft: Draft, dimension: Table) -> None:
    purged_df = draft.read(PURGED_MEMBERS).filter(F.col("table_name") == dimension.name)
    join_condition = F.col(dimension.id_column) == F.col("member_id")
    draft.write(
        dimension, draft.read(dimension).join(purged_df, join_condition, "left_anti")
    )
