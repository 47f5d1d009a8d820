"""Find maximal repeated substrings and all of their occurrences.

The suffix array reports a long repeat as a chain of overlapping fragments, one per segment. The
first fragment of each chain is extended in both directions while all its occurrences match.
The longest common prefix of a set of strings equals that of its lexicographic min and max, so no
task has to collect all occurrences of a repeat, however frequent it is.
"""

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import make_struct_array
from starloom.llm.documents import (
    KEY_COLUMNS,
    join_by_key,
    key_columns,
    with_arrow_columns,
)
from starloom.llm.repeats import BUCKET_SIZE, MIN_LENGTH, find_occurrences
from starloom.llm.runtime import Workspace
from starloom.operators.combine import join_aggregated, union_all

_CONTEXT_GROWTH_FACTOR = 16
_SIDES = ("before", "after")


def find_repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return maximal repeat occurrences as ``repeat_id``, ``doc_id``, ``start`` and ``length``.

    Every repeated substring of ``min_length`` bytes is contained in a group with the same number of
    occurrences, and no group can be extended by a byte across all its occurrences. Positions are
    zero-based UTF-8 byte offsets. Occurrences may overlap, nest or share a document. Duplicate
    input rows are reported separately, and null or short texts produce no rows.
    """
    spark = docs.sparkSession
    fragments = find_occurrences(docs, min_length, bucket_size, nested=True).distinct()
    texts = docs.select(*key_columns(), F.col("text").cast("binary"))
    with Workspace(spark) as scratch:
        pending, reach, completed = (
            scratch.materialize(_drop_overlapping_repeats(fragments)),
            min_length,
            [],
        )
        while not completed or not pending.isEmpty():
            reach *= _CONTEXT_GROWTH_FACTOR
            extensions = scratch.materialize(
                _compute_common_context(pending, texts, reach)
            )
            extended = pending.join(extensions, "repeat_id")
            completed.append(extended.filter(F.greatest(*_SIDES) < reach))
            pending = scratch.materialize(
                extended.filter(F.greatest(*_SIDES) == reach).drop(*_SIDES)
            )

        # Chains split by a more frequent substring extend to the same repeat, so deduplicate them.
        before = F.col("before")
        length = F.col("before") + F.col("length") + F.col("after")
        repeat_id = F.xxhash64(
            "first.doc", "first.version", F.col("first.start") - before, length
        )
        start = (F.col("start") - before).alias("start")
        occurrence = F.struct(
            repeat_id.alias("repeat_id"), start, length.alias("length")
        )
        doc_repeats = (
            union_all(completed)
            .groupBy(*KEY_COLUMNS)
            .agg(F.collect_set(occurrence).alias("found"))
        )
        doc_repeats = Workspace(spark).materialize(doc_repeats)
    return (
        join_by_key(docs.select("doc_id", "text"), doc_repeats, "inner")
        .select("doc_id", F.inline("found"))
        .select("repeat_id", "doc_id", "start", "length")
    )


def _drop_overlapping_repeats(fragments: DataFrame) -> DataFrame:
    """Drop fragments that overlap an earlier fragment with the same relative occurrence offsets."""
    first_occurrences = fragments.groupBy("repeat_id").agg(
        F.min(F.struct(*KEY_COLUMNS, "start")).alias("first")
    )
    with_first = join_aggregated(fragments, first_occurrences, ["repeat_id"])
    start = F.col("first.start")
    layout_hash = F.bit_xor(F.xxhash64(*KEY_COLUMNS, F.col("start") - start)).alias(
        "layout"
    )
    preceding_window = (
        Window.partitionBy("layout")
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chain_heads = (
        with_first.groupBy("repeat_id", "first", "length")
        .agg(layout_hash)
        .withColumn("covered", F.max(start + F.col("length")).over(preceding_window))
        .filter(F.isnull("covered") | (start > F.col("covered")))
    )
    return with_first.join(chain_heads, "repeat_id", "left_semi")


def _compute_common_context(
    occurrences: DataFrame, texts: DataFrame, reach: int
) -> DataFrame:
    """Count the bytes, up to ``reach``, shared ``before`` and ``after`` a repeat's occurrences."""
    span = F.struct(
        "repeat_id", "start", (F.col("start") + F.col("length")).alias("stop")
    )
    doc_spans = occurrences.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(span).alias("places")
    )
    context_bounds = (
        join_aggregated(texts, doc_spans, KEY_COLUMNS)
        .mapInArrow(
            partial(_extract_contexts, reach),
            "repeat_id long, before binary, after binary",
        )
        .groupBy("repeat_id")
        .agg(*(F.array(F.min(side), F.max(side)).alias(side) for side in _SIDES))
    )

    def compute_prefix_lengths(*sides: pa.Array) -> pa.Array:
        lengths = (
            [len(commonprefix(pair)) for pair in side.to_pylist()] for side in sides
        )
        return make_struct_array(
            **{
                side: pa.array(values, pa.int32())
                for side, values in zip(_SIDES, lengths)
            }
        )

    return with_arrow_columns(
        context_bounds, compute_prefix_lengths, "before int, after int", *_SIDES
    )


def _extract_contexts(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``reach`` bytes on each side of every occurrence, with ``before`` reversed."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        text = row["text"]
        ids, starts, stops = zip(*map(dict.values, row["places"]))
        before = [text[max(start - reach, 0) : start][::-1] for start in starts]
        after = [text[stop : stop + reach] for stop in stops]
        yield pa.record_batch({"repeat_id": ids, "before": before, "after": after})
