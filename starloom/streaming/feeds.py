"""Streaming feed readers, and sinks that publish each micro-batch exactly once.

None of these streams sets an event-time watermark. Orders arrive up to ten months late and are
redelivered years later, so a watermark would drop them.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starloom.functions.rows import row_digest
from starloom.session import configure_session
from starloom.storage.columns import (
    SchemaError,
    schema_with_sentinels,
    find_file_schema_mismatches,
    fail_on_sentinels,
    schema_errors,
)
from starloom.storage.files import SharedPath
from starloom.storage.store import Draft, TableStore
from starloom.table import Table

# Caps micro-batch size after a backlog, which also limits the rows a hot key sends to one task.
MAX_BATCH_BYTES = 16 * 1024**3


class CheckpointError(RuntimeError):
    """Raised when a stream's checkpoint is not the one that issued the store's batch IDs."""


def read_feed(
    spark: SparkSession,
    feeds_dir: str,
    table: Table,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files in ``feeds_dir/NAME`` using the table's declared schema.

    A missing or mistyped column raises ``SchemaError``: immediately for existing files, and in
    ``run_stream`` for files that arrive later, in which case the batch is not published.
    """
    path = f"{feeds_dir}/{table.name}"
    if any(not name.startswith(("_", ".")) for name in SharedPath(spark, path).names()):
        if mismatches := find_file_schema_mismatches(spark, table, path):
            raise SchemaError(f"In {feeds_dir}: {'; '.join(mismatches)}")
    reader = configure_session(spark).readStream.schema(schema_with_sentinels(table))
    return fail_on_sentinels(
        table, reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
    )


def forward_to_feed(df: DataFrame, feeds_dir: str, table: Table) -> DataStreamWriter:
    """Return a writer that appends each distinct row to ``feeds_dir/NAME`` at least once.

    Deduplicating per batch combines duplicates before the shuffle, unlike a stateful operator.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        batch.distinct().write.parquet(f"{feeds_dir}/{table.name}", mode="append")

    return (
        table.conform(df)
        .writeStream.option("checkpointLocation", f"{feeds_dir}/_streams/{table.name}")
        .foreachBatch(write_batch)
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns, treating nulls as equal.

    The state store holds a hash of each row instead of its string values, which can be very long.
    """
    hashed_df = df.withColumn("_digest", row_digest(df.columns))
    return hashed_df.dropDuplicates(["_digest"]).drop("_digest")


def publish_batches(
    df: DataFrame,
    store: TableStore,
    name: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``apply_batch`` on each micro-batch and publishes the changes.

    The batch ID is committed with the tables, so a batch that Spark replays after a failure is not
    applied twice. Batch IDs restart with a new checkpoint, so the checkpoint's query ID is
    committed too, and a stream that has lost its checkpoint fails.
    """
    last_batch_key = f"last_batch:{name}"
    query_id_key = f"checkpoint:{name}"
    checkpoint = f"{store.root}/_streams/{name}"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        query_id = json.loads(
            SharedPath(store.spark, f"{checkpoint}/metadata").read_text()
        )["id"]
        if draft.notes.setdefault(query_id_key, query_id) != query_id:
            raise CheckpointError(
                f"{checkpoint} was lost. Restore it, or stream into a new store"
            )
        if batch_id <= draft.notes.get(last_batch_key, -1):
            # Evaluate the replayed batch anyway, or the stream's state store will not advance.
            batch.write.format("noop").mode("append").save()
            return
        apply_batch(draft, batch)
        draft.notes[last_batch_key] = batch_id
        draft.publish()

    return (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish_batch)
    )


def append_batches(df: DataFrame, store: TableStore, table: Table) -> DataStreamWriter:
    """Return a writer that appends every row of the stream to ``table`` exactly once."""
    return publish_batches(
        df, store, table.name, lambda draft, batch: draft.append(table, batch)
    )


def run_stream(writer: DataStreamWriter, interval: str | None = None) -> None:
    """Process all available data and stop, or keep running at an ``interval`` like ``1 minute``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with schema_errors():
        writer.trigger(**trigger).start().awaitTermination()
