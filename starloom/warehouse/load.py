"""Batch job that loads the extracts of the four sources into the star schema."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model import (
    BIGINT,
    F_ORDER,
    ORDER_KEY,
    ORDER_RECORDS,
    TEXT,
    TIMESTAMP,
    WAREHOUSE_TABLES,
)
from starloom.operators.combine import union_all
from starloom.operators.merge import diff_column_values
from starloom.operators.prefilter import likely_matches
from starloom.sources.records import (
    Sources,
    describe_sources,
    read_extracts,
    stage_records,
)
from starloom.sources.screening import VALIDITY_PARTITIONING, validate_staged_records
from starloom.storage.locations import ParquetFolder, open_external
from starloom.storage.store import Draft, Snapshot, TableStore
from starloom.table import Table, column
from starloom.warehouse.merging import (
    IMPORT_WATERMARK_KEY,
    Load,
    LoadRules,
    merge_dimensions,
    merge_facts,
    resolve_keys,
)
from starloom.warehouse.star import StarSchema

logger = logging.getLogger(__name__)

CHANGE_LOG = Table(
    "change_log",
    (
        column("load_id", BIGINT, "The load that changed the value"),
        column("load_dttm", TIMESTAMP, "That load's time, in UTC"),
        column("table_name", TEXT),
        column("row_id", BIGINT),
        column("column_name", TEXT),
        column("old_value", TEXT),
        column("new_value", TEXT),
    ),
)

# Progress messages passed to the ``on_step`` callback as each step completes.
DIMENSIONS_WRITTEN = "dimensions written"
FACTS_WRITTEN = "facts written"


class LoadResult(NamedTuple):
    """A completed load and the resulting warehouse snapshot."""

    load: Load
    warehouse: Snapshot

    def facts(self) -> DataFrame:
        """Return all facts with their dimensions' natural keys and the load's upsert action."""
        return (
            StarSchema.of(self.warehouse)
            .described_facts()
            .select(
                "order_id",
                self.load.stored_id(F_ORDER).alias("stored_order_id"),
                *ORDER_KEY,
                *F_ORDER.attributes,
                "load_dttm",
                self.load.action(F_ORDER).alias("action"),
            )
        )

    def summary(self) -> DataFrame:
        """Return the inserted, updated, kept and total row counts for each table."""
        return union_all(
            self.warehouse.read(table).agg(
                F.lit(table.name).alias("table_name"),
                *(
                    F.count_if(self.load.action(table) == action).alias(
                        f"rows_{action}"
                    )
                    for action in ("inserted", "updated", "kept")
                ),
                F.count("*").alias("rows_after"),
            )
            for table in WAREHOUSE_TABLES
        )

    def changes(self) -> DataFrame:
        """Return the change log entries written by a ``changed_only`` load."""
        return (
            self.warehouse.read(CHANGE_LOG)
            .filter(self.load.wrote_row())
            .drop(*self.load.marks())
        )


def import_warehouse(
    store: TableStore, location: str, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> Snapshot:
    """Initialize an empty store from an existing warehouse, without modifying the source tables.

    Parquet files are referenced in place, and catalog tables are copied. New ids also start above
    the facts' foreign keys, so an orphaned fact can never be linked to an unrelated dimension row.
    A null in a required column or a duplicate id raises ``ConstraintError``.
    """
    draft = store.draft()
    source = open_external(store.spark, location)
    if draft.version:
        raise ValueError(f"{store.root} already holds tables")
    source.check(tables)
    watermark_columns = ["load_dttm", *(table.id_column for table in tables)]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    combined_df = reduce(union_by_name, map(source.read, tables))
    max_values = combined_df.agg(
        *(F.max(name).alias(name) for name in watermark_columns)
    ).first()
    for table in tables:
        if isinstance(source, ParquetFolder):
            draft.adopt(table, source.path(table))
        else:
            draft.write(table, source.read(table))
        draft.reserve_ids(table, max_values[table.id_column] or 0)
    if max_values.load_dttm:
        draft.notes[IMPORT_WATERMARK_KEY] = max_values.load_dttm.isoformat()
    return draft.publish()


def open_warehouse(spark: SparkSession, root: str) -> TableStore:
    """Open the store at ``root``.

    A new store first imports any exported tables found there, so that a load cannot shadow them.
    """
    store = TableStore(spark, root)
    if not store.snapshot().version and any(
        map(ParquetFolder(spark, root).has, WAREHOUSE_TABLES)
    ):
        import_warehouse(store, root)
    return store


def create_scratch_warehouse(
    spark: SparkSession, location: str, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> TableStore:
    """Create a temporary store initialized from the warehouse exported to ``location``."""
    return import_warehouse(TableStore.temporary(spark), location, tables).store


def find_completed_load(
    warehouse: Snapshot, sources: Sources, stamp: datetime, rules: LoadRules
) -> LoadResult | None:
    """Return the result of the latest load if it ran with these arguments, otherwise ``None``."""
    latest = Load.latest(warehouse)
    if latest and (latest.stamp, latest.origin, latest.rules) == (
        stamp,
        describe_sources(sources),
        rules,
    ):
        return LoadResult(latest, warehouse)
    return None


def load_warehouse(
    spark: SparkSession,
    sources: Sources,
    warehouse: str,
    stamp: datetime,
    rules: LoadRules = LoadRules(),
    on_step: Callable[[str], None] = logger.info,
) -> LoadResult:
    """Load the extracts at ``sources`` into the store ``warehouse``, as of ``stamp``.

    The job stages the distinct order records, upserts the three dimensions and then the facts, and
    publishes all tables atomically. Missing tables are created.

    Rerunning with the same arguments is idempotent. A load interrupted after the dimensions were
    checkpointed resumes with the facts, and a published load is not applied twice.
    """
    store = open_warehouse(spark, warehouse)
    draft = store.draft()
    if completed_load := find_completed_load(draft.copy(), sources, stamp, rules):
        return completed_load

    load_args = (stamp, describe_sources(sources), rules)
    checkpoint_key = hashlib.sha256(repr(load_args).encode()).hexdigest()
    if not draft.resume(checkpoint_key):
        draft.create(*WAREHOUSE_TABLES)
        _load_dimensions(draft, sources, Load.begin(draft, *load_args))
        draft.save(checkpoint_key)
        on_step(DIMENSIONS_WRITTEN)

    load = Load.latest(draft)
    records_df = draft.read(ORDER_RECORDS)
    merge_facts(
        draft, resolve_keys(records_df, draft, load.may_have_met(), merged=True), load
    )
    on_step(FACTS_WRITTEN)
    if rules.changed_only:
        _log_changes(store.snapshot(draft.version), draft, load)
    return LoadResult(load, draft.publish())


def _load_dimensions(draft: Draft, sources: Sources, load: Load) -> None:
    partitioning = VALIDITY_PARTITIONING if load.rules.screen else None
    records_df = stage_records(draft, read_extracts(draft.spark, sources), partitioning)
    if load.rules.screen:
        records_df = validate_staged_records(draft)
    merge_dimensions(draft, records_df, load)


def _log_changes(before: Snapshot, draft: Draft, load: Load) -> None:
    def diff_table(table: Table) -> DataFrame:
        written_df = draft.read(table).filter(load.wrote_row())
        previous_df = likely_matches(before.read(table), written_df, [table.id_column])
        changes_df = diff_column_values(
            previous_df, written_df, table.id_column, table.attributes
        )
        return changes_df.withColumns(load.marks() | {"table_name": F.lit(table.name)})

    change_dfs = [
        diff_table(table)
        for table in WAREHOUSE_TABLES
        if before.has(table)
        and not set(before.folders(table)) <= set(draft.folders(table))
    ]
    draft.create(CHANGE_LOG)
    if change_dfs:
        draft.append(CHANGE_LOG, union_all(change_dfs))
