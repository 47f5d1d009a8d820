"""Load steps shared by the nightly batch job and the streaming job."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import timestamp_literal
from starloom.functions.rows import all_not_null
from starloom.model import (
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    DIMENSIONS,
    F_ORDER,
    MEMBER_IDS,
    WAREHOUSE_TABLES,
)
from starloom.operators.combine import union_all
from starloom.operators.keysets import KeySet
from starloom.operators.merge import (
    MatchRule,
    find_conflicting_keys,
    detect_changes,
    greatest_per_key,
    upsert,
)
from starloom.operators.numbering import with_global_row_number
from starloom.operators.prefilter import (
    find_duplicate_hashes,
    split_by_duplicate_hashes,
)
from starloom.storage.locations import Tables
from starloom.storage.scratch import HIGH_COMPRESSION_CODEC, ScratchDir
from starloom.storage.store import Draft, Snapshot
from starloom.table import Table

# Metadata key for the maximum load timestamp in the tables a warehouse was imported from.
IMPORT_WATERMARK_KEY = "adopted_until"
_LATEST_LOAD_KEY = "load"


class ConflictError(ValueError):
    """Raised when a strict load receives conflicting records for the same key."""


@dataclass(frozen=True)
class LoadRules:
    """Load options. By default, every record is accepted and every matched row is updated."""

    # Update only rows whose values changed, and log the overwritten values.
    changed_only: bool = False
    # Fail on conflicting records for a key instead of keeping the greatest.
    strict: bool = False
    # Quarantine records that fail validation instead of loading them.
    screen: bool = False


@dataclass(frozen=True)
class Load:
    """Metadata for a load: its id, timestamp, source, rules and each table's initial maximum id."""

    load_id: int
    stamp: datetime
    origin: str
    rules: LoadRules
    ids_before: dict[str, int]

    @classmethod
    def latest(
        cls, warehouse: Snapshot, metadata_key: str = _LATEST_LOAD_KEY
    ) -> Self | None:
        """Return the load recorded under ``metadata_key``, by default the most recent one."""
        metadata = warehouse.notes.get(metadata_key)
        if metadata is None:
            return None
        stamp = datetime.fromisoformat(metadata["stamp"])
        rules = LoadRules(**metadata["rules"])
        return cls(**metadata | {"stamp": stamp, "rules": rules})

    @classmethod
    def begin(
        cls, draft: Draft, stamp: datetime, origin: str, rules: LoadRules
    ) -> Self:
        """Register a new load in ``draft``.

        ``stamp`` must be later than the previous load's, or incremental refreshes would miss rows.
        """
        previous = cls.latest(draft)
        if stamp.tzinfo is not None:
            raise ValueError("The load time must be given in UTC, without a time zone")
        if previous and stamp <= previous.stamp:
            raise ValueError(
                f"The load time {stamp} is not after the last one, {previous.stamp}"
            )
        max_ids = {
            table.name: draft.last_id(table)
            for table in WAREHOUSE_TABLES
            if draft.has(table)
        }
        load = cls(
            previous.load_id + 1 if previous else 1, stamp, origin, rules, max_ids
        )
        draft.notes[_LATEST_LOAD_KEY] = asdict(load) | {"stamp": stamp.isoformat()}
        return load

    @classmethod
    def carry_on(cls, draft: Draft, stamp: datetime, origin: str) -> Self:
        """Register the next micro-batch of a streaming load, starting the load on the first batch.

        All batches share the first batch's load id, so they recognize each other's rows even if
        other loads run in between. Each has its own ``stamp``, which may equal the previous one's.
        """
        previous = cls.latest(draft)
        first_batch_key = f"first_batch:{origin}"
        if not previous or (previous.stamp, previous.origin) != (stamp, origin):
            cls.begin(draft, stamp, origin, LoadRules())
        draft.notes.setdefault(first_batch_key, draft.notes[_LATEST_LOAD_KEY])
        return replace(cls.latest(draft, first_batch_key), stamp=stamp)

    def marks(self) -> dict[str, Column]:
        """Return the audit columns that this load sets on every row it writes."""
        return {
            "load_dttm": timestamp_literal(self.stamp),
            "load_id": F.lit(self.load_id),
        }

    def wrote_row(self) -> Column:
        """Return a predicate for rows that this load inserted or updated."""
        return F.col("load_id").eqNullSafe(self.load_id)

    def may_have_met(self) -> Column:
        """Return a predicate for a superset of the dimension rows this load inserted or matched."""
        return F.lit(True) if self.rules.changed_only else self.wrote_row()

    def stored_id(self, table: Table, column_name: str | None = None) -> Column:
        """Return the ``table`` id held in ``column_name``, or null if this load generated it."""
        row_id = F.col(column_name or table.id_column)
        return F.when(row_id <= self.ids_before[table.name], row_id)

    def action(self, table: Table) -> Column:
        """Return this load's upsert action for each row: ``inserted``, ``updated`` or ``kept``."""
        is_inserted = self.stored_id(table).isNull()
        return (
            F.when(is_inserted, "inserted")
            .when(self.wrote_row(), "updated")
            .otherwise("kept")
        )

    def overwrites(self, existing: Column, incoming: Column) -> Column:
        """Return the condition under which incoming values overwrite a matched row.

        Values from earlier loads are overwritten. If an earlier batch of this load wrote the row,
        the greater values are kept, so the result does not depend on batch boundaries.
        """
        should_update = (
            ~existing.eqNullSafe(incoming) if self.rules.changed_only else F.lit(True)
        )
        return F.when(self.wrote_row(), incoming > existing).otherwise(should_update)


def get_last_write_time(warehouse: Snapshot) -> datetime | None:
    """Return an upper bound on the warehouse's load timestamps, using only metadata."""
    load = Load.latest(warehouse)
    import_watermark = warehouse.notes.get(IMPORT_WATERMARK_KEY)
    timestamps = [
        load and load.stamp,
        import_watermark and datetime.fromisoformat(import_watermark),
    ]
    return max(filter(None, timestamps), default=None)


def next_load_timestamp(warehouse: Snapshot, requested: datetime) -> datetime:
    """Return ``requested``, advanced if necessary to just after the warehouse's last write."""
    last_write = get_last_write_time(warehouse)
    return (
        max(requested, last_write + timedelta(microseconds=1))
        if last_write
        else requested
    )


def deduplicate_by_natural_key(
    df: DataFrame, table: Table, rules: LoadRules
) -> DataFrame:
    """Keep one record per natural key.

    The sources do not indicate which record is newest, so the one with the greatest values is kept.
    """
    key = table.natural_key
    attributes = table.attributes
    if rules.strict and (
        conflict_count := find_conflicting_keys(df, key, attributes).count()
    ):
        raise ConflictError(
            f"{conflict_count} keys of {table.name} arrive in contradicting versions"
        )
    return greatest_per_key(df, key, attributes)


def merge_rows(
    draft: Draft,
    table: Table,
    source_df: DataFrame,
    load: Load,
    update_rule: MatchRule | None = None,
) -> None:
    """Upsert ``source_df`` into a warehouse table. ``update_rule`` defaults to ``load.overwrites``.

    Only partitions with updated rows are rewritten. Elsewhere, inserts are appended as new files.
    Rows that only need their audit columns updated are looked up by id, which avoids a shuffle.
    """
    update_rule = update_rule or load.overwrites
    is_update = ~F.col("is_new")
    is_partitioned = draft.is_partitioned(table)
    partition_expr = (
        F.expr(table.partitioning.expression) if is_partitioned else F.lit(None)
    )
    with ScratchDir(draft.spark) as scratch:
        source_df = scratch.materialize(source_df, HIGH_COMPRESSION_CODEC)
        partitions = draft.partitions_for(table, source_df)
        target_df = (
            draft.read(table, partitions).drop("load_dttm")
            if draft.folders(table, partitions)
            else None
        )
        changes_df = detect_changes(
            table, target_df, source_df, update_rule, "confirmed_id"
        )
        if target_df is not None:
            changes_df = scratch.materialize(changes_df, HIGH_COMPRESSION_CODEC)
        affected_partitions = (
            changes_df.groupBy(partition_expr.cast("string"))
            .agg(F.bool_or(is_update))
            .collect()
        )
        if not affected_partitions:
            return
        updated_partitions = [
            name for name, has_update in affected_partitions if has_update
        ]
        partitions_to_rewrite = (
            None if updated_partitions and not is_partitioned else updated_partitions
        )
        target_df, last_id = draft.read(table, partitions_to_rewrite), draft.last_id(
            table
        )
        upserts_df = changes_df.filter(F.isnull("confirmed_id")).drop("confirmed_id")
        merged_df = upsert(
            table, target_df, upserts_df, last_id, load.marks(), update_rule
        )
        if updated_partitions:
            audit_only_df = changes_df.select(
                F.col("confirmed_id").alias(table.id_column)
            ).dropna()
            merged_df = _update_audit_columns(
                merged_df, KeySet.of(audit_only_df, scratch), load
            )
        draft.append(
            table,
            merged_df,
            replacing=partitions_to_rewrite,
            rebalance=not updated_partitions,
        )


def _update_audit_columns(df: DataFrame, ids: KeySet, load: Load) -> DataFrame:
    needs_update = F.col("_due")
    audit_columns = load.marks()
    updates = {
        name: F.when(needs_update, value).otherwise(F.col(name))
        for name, value in audit_columns.items()
    }
    return ids.marked(df, "_due").withColumns(updates).drop("_due")


def merge_dimension(
    draft: Draft, dimension: Table, records_df: DataFrame, load: Load
) -> None:
    """Upsert a dimension from the order records, discarding their source system ids."""
    merge_rows(
        draft,
        dimension,
        deduplicate_by_natural_key(records_df, dimension, load.rules),
        load,
    )


def merge_dimensions(draft: Draft, records_df: DataFrame, load: Load) -> None:
    """Upsert the three dimensions sequentially, so a lost executor affects only one of them."""
    for dimension in DIMENSIONS.values():
        merge_dimension(draft, dimension, records_df, load)


def resolve_keys(
    records_df: DataFrame,
    warehouse: Tables,
    member_filter: Column | None = None,
    merged: bool = False,
) -> DataFrame:
    """Replace each record's natural keys with surrogate keys, one row per matching combination.

    Records without a match in all three dimensions are dropped. ``member_filter`` must hold for
    every matching dimension row; it prunes the dimensions before the shuffle.

    Set ``merged`` if the records are already upserted into the dimensions, so that every key
    without nulls exists there. If the stored keys have no hash collisions, equal hashes then imply
    equal keys, and the joins use the hashes to avoid shuffling string columns.
    """
    resolved_df = records_df.withColumnRenamed("order_id", "source_order_id").drop(
        *MEMBER_IDS
    )
    # Join products first, so their long descriptions are shuffled at most once.
    dimension_dfs = {
        dimension: warehouse.read(dimension).filter(
            F.lit(True) if member_filter is None else member_filter
        )
        for dimension in (D_PRODUCT, D_CRAFTSMAN, D_CUSTOMER)
    }
    join_keys = {dimension: list(dimension.natural_key) for dimension in dimension_dfs}
    if merged and not _has_hash_collisions(dimension_dfs):
        for dimension in join_keys:
            hash_columns = {f"_{dimension.name}_key": _key_hash(dimension)}
            resolved_df, join_keys[dimension] = resolved_df.withColumns(
                hash_columns
            ), list(hash_columns)
            dimension_dfs[dimension] = dimension_dfs[dimension].withColumns(
                hash_columns
            )
    for dimension, key in join_keys.items():
        resolved_df = resolved_df.join(
            dimension_dfs[dimension].select(dimension.id_column, *key), key
        )
    return resolved_df.select(
        "source_order_id", *F_ORDER.natural_key, *F_ORDER.attributes
    )


def _key_hash(dimension: Table) -> Column:
    """Hash the natural key, cast to its stored types.

    The hash is null if any key column is null, so such rows never match in a join.
    """
    key = dimension.natural_key
    key_columns = (F.col(name).cast(dimension.schema[name].dataType) for name in key)
    return F.when(all_not_null(key), F.xxhash64(*key_columns))


def _has_hash_collisions(dimension_dfs: Mapping[Table, DataFrame]) -> bool:
    def find_collisions(dimension: Table) -> DataFrame:
        key = dimension.natural_key
        keyed_df = dimension_dfs[dimension].filter(all_not_null(key))
        _, same_hash_df = split_by_duplicate_hashes(
            keyed_df, find_duplicate_hashes(keyed_df, key), key
        )
        return find_duplicate_hashes(same_hash_df.select(*key).distinct(), key)

    return union_all(map(find_collisions, dimension_dfs)).count() > 0


def merge_facts(draft: Draft, orders_df: DataFrame, load: Load) -> None:
    """Upsert the fact table from the output of ``resolve_keys`` on distinct records.

    Orders without a created date cannot be matched or deduplicated, so they are always inserted.
    """
    has_date = F.isnotnull("order_created_date")
    source_df = deduplicate_by_natural_key(
        orders_df.filter(has_date), F_ORDER, load.rules
    ).unionByName(orders_df.filter(~has_date), allowMissingColumns=True)
    merge_rows(draft, F_ORDER, source_df, load)


def assign_new_member_ids(
    dimension: Table, target_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Assign consecutive ids to new natural keys in key order, starting after the current maximum."""
    key = list(dimension.natural_key)
    id_column = dimension.id_column
    existing_keys_df = target_df.select(*key).distinct()
    new_keys_df = (
        source_df.select(*key)
        .filter(all_not_null(key))
        .distinct()
        .join(existing_keys_df, key, "left_anti")
    )
    last_id = target_df.agg(F.zeroifnull(F.max(id_column))).scalar()
    numbered_df = with_global_row_number(new_keys_df, key, "position")
    return numbered_df.select((last_id + F.col("position")).alias(id_column), *key)
