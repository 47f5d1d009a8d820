"""Find and remove repeated substrings using a distributed suffix array.

Each window of ``min_length`` bytes has an anchor: its minimizer, the k-gram with the lowest hash.
Identical windows have the same anchor, so the suffix array can be partitioned into one independent
bucket per anchor:

1. Split texts into overlapping segments, each covering the windows that share an anchor. Only
   their hashes are shuffled, and segments with a unique anchor are filtered out.
2. Count and deduplicate identical segments, then fetch one copy of each from its source text.
3. Sort the suffixes of each bucket's segments and find the maximal repeats with a stack scan.
4. Split skewed buckets that have too many distinct segments to sort in one task. Their segments
   are processed recursively as input texts, with longer anchors, up to the full window length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starloom.llm.arrays import RaggedArray, changes, make_struct_array, rebatch_by_key
from starloom.llm.documents import (
    KEY_COLUMNS,
    join_by_key,
    key_columns,
    unique_column_name,
    with_arrow_columns,
)
from starloom.llm.hashing import find_minimizers
from starloom.llm.runtime import Workspace
from starloom.llm.suffix_array import (
    SuffixArray,
    find_maximal_repeats,
    build_suffix_array,
)
from starloom.operators.combine import join_aggregated, repartition_for_fanout

MIN_LENGTH = 200
BUCKET_SIZE = 1024

_SEGMENTS_SCHEMA = (
    "doc long, version long, copies long, anchor long, digest long, "
    "start int, length int, anchor_at int"
)
_CONTENTS_SCHEMA = (
    "anchor long, digest long, copies long, anchor_at int, crowded boolean, text binary"
)
_OCCURRENCES_SCHEMA = (
    "anchor long, digest long, offset int, repeat_length int, repeat_id long"
)

Batches = Iterator[pa.RecordBatch]


def find_occurrences(
    docs: DataFrame, min_length: int, bucket_size: int, nested: bool
) -> DataFrame:
    """Return the document key, ``start`` and ``length`` of repeats that are maximal in a segment.

    All occurrences of a substring share a ``repeat_id``. Occurrences contained in a longer one are
    omitted unless ``nested`` is true.
    """
    if min(min_length, bucket_size) < 1:
        raise ValueError("min_length and bucket_size must be positive")
    texts = docs.select(*key_columns(), F.lit(1).cast("long").alias("copies"), "text")
    search = _RepeatSearch(min_length, ceil(min_length / 3), bucket_size, nested)
    return search.run(texts, Workspace(docs.sparkSession))


def with_repeats_removed(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Add each text's remaining bytes after removing repeated substrings of ``min_length`` bytes.

    All occurrences are removed, including those within one document or in duplicate rows. Adds
    ``removed_spans`` (the maximal removed UTF-8 byte ranges, as ``start`` and ``stop``) and
    ``kept_bytes``. Null text is treated as empty. ``bucket_size`` limits the work per task and
    does not affect the result.
    """
    spans = _merge_spans(
        find_occurrences(docs, min_length, bucket_size, nested=False), "removed_spans"
    )
    docs_with_spans = join_by_key(docs, spans, "left").withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array())
    )

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return make_struct_array(
            kept_bytes=pa.array(
                map(b"".join, _iter_remaining_parts(texts, spans)), pa.binary()
            )
        )

    return with_arrow_columns(
        docs_with_spans, remove_spans, "kept_bytes binary", "text", "removed_spans"
    )


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Remove the spans found by ``with_repeats_removed`` from ``text``, keeping rows and columns.

    A multi-byte character split by a span boundary is dropped entirely. Null texts stay null.
    """
    spans_column = unique_column_name(docs, "spans")
    spans = _merge_spans(
        find_occurrences(docs, min_length, bucket_size, nested=False), spans_column
    )

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned_texts = [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _iter_remaining_parts(texts, spans)
        ]
        return make_struct_array(
            text=pa.array(cleaned_texts, pa.string(), mask=texts.is_null())
        )

    docs_with_spans = join_by_key(docs, spans, "left")
    return with_arrow_columns(
        docs_with_spans, remove_spans, "text string", "text", spans_column
    ).drop(spans_column)


def _merge_spans(occurrences: DataFrame, output_column: str) -> DataFrame:
    """Merge each document's overlapping or adjacent occurrences into a sorted list of spans."""
    doc_window = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "length")
    stop = F.col("start") + F.col("length")
    max_previous_stop = F.max(stop).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn("after_gap", F.col("start") > max_previous_stop)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy(*KEY_COLUMNS, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max(stop).alias("stop")).alias(
                "span"
            )
        )
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("span")).alias(output_column))
        .hint("rebalance")
    )


def _iter_remaining_parts(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    data = RaggedArray.of_bytes(texts)
    for index, removed_spans in enumerate(spans.to_pylist()):
        text = data.row(index).tobytes()
        bounds = [
            0,
            *(bound for span in removed_spans or () for bound in span.values()),
            len(text),
        ]
        yield [text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])]


def _hash_segments(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    view = memoryview(data)
    spans = zip(starts.tolist(), (starts + lengths).tolist())
    digests = [xxh3_64_intdigest(view[start:stop]) for start, stop in spans]
    return np.array(digests, np.uint64).view(np.int64)


@dataclass(frozen=True)
class _RepeatSearch:
    """One recursion level of the repeat search, with a fixed anchor length."""

    min_length: int
    anchor_length: int
    bucket_size: int
    nested: bool

    def run(self, texts: DataFrame, output_workspace: Workspace) -> DataFrame:
        """Find repeat occurrences in keyed ``texts``, counting each row ``copies`` times."""
        spark = texts.sparkSession
        with Workspace(spark) as scratch:
            with Workspace(spark) as segment_scratch:
                segments = segment_scratch.materialize(
                    texts.mapInArrow(self._cut, _SEGMENTS_SCHEMA)
                )
                anchor_counts = segments.groupBy("anchor").agg(
                    F.sum("copies").alias("uses")
                )
                shared_anchors = anchor_counts.filter(F.col("uses") > 1)
                candidates = scratch.materialize(
                    join_aggregated(segments, shared_anchors, ["anchor"], "left_semi")
                )

            sources = join_aggregated(
                texts.select(*KEY_COLUMNS, "text"),
                self._one_of_each(candidates),
                KEY_COLUMNS,
            )
            contents = scratch.materialize(
                sources.dropDuplicates(KEY_COLUMNS).mapInArrow(
                    _fetch_segments, _CONTENTS_SCHEMA
                )
            )
            occurrences = (
                repartition_for_fanout(contents.filter(~F.col("crowded")), "anchor")
                .sortWithinPartitions("anchor")
                .mapInArrow(self._scan, _OCCURRENCES_SCHEMA)
            )
            skewed_segments = contents.filter("crowded")
            if not skewed_segments.isEmpty():
                occurrences = occurrences.unionByName(
                    self._split(skewed_segments, scratch)
                )
            return output_workspace.materialize(
                candidates.join(occurrences, ["anchor", "digest"]).select(
                    *KEY_COLUMNS,
                    (F.col("start") + F.col("offset")).alias("start"),
                    F.col("repeat_length").alias("length"),
                    "repeat_id",
                )
            )

    def _one_of_each(self, segments: DataFrame) -> DataFrame:
        """Deduplicate segments and group them by the source text to fetch them from."""
        distinct_segments = segments.groupBy(
            "anchor", "digest", "length", "anchor_at"
        ).agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct(*KEY_COLUMNS, "start")).alias("source"),
        )
        can_split = self.anchor_length < self.min_length
        skewed_buckets = (
            distinct_segments.groupBy("anchor")
            .count()
            .filter(F.col("count") > self.bucket_size)
        )
        needs_split = (F.isnotnull("count") & F.lit(can_split)).alias("crowded")
        segment = F.struct(
            "anchor",
            "digest",
            "copies",
            "anchor_at",
            needs_split,
            "source.start",
            "length",
        )
        return (
            join_aggregated(distinct_segments, skewed_buckets, ["anchor"], "left")
            .groupBy("source.doc", "source.version")
            .agg(F.collect_list(segment).alias("segments"))
        )

    def _split(
        self, skewed_segments: DataFrame, output_workspace: Workspace
    ) -> DataFrame:
        next_anchor_length = (
            self.min_length - (self.min_length - self.anchor_length) // 6
        )
        texts = skewed_segments.select("anchor", "digest", "copies", "text").toDF(
            *KEY_COLUMNS, "copies", "text"
        )
        occurrences = replace(self, anchor_length=next_anchor_length).run(
            texts, output_workspace
        )
        return occurrences.toDF(
            "anchor", "digest", "offset", "repeat_length", "repeat_id"
        )

    def _cut(self, batches: Batches) -> Batches:
        for batch in batches:
            texts = RaggedArray.of_bytes(batch["text"])
            anchors, positions, starts = find_minimizers(
                texts, self.anchor_length, self.min_length
            )
            rows = texts.rows_at(starts)
            last_window_starts = np.append(starts, len(texts.values))[1:] - 1
            lengths = (
                np.minimum(last_window_starts + self.min_length, texts.bounds[rows + 1])
                - starts
            )
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in (*KEY_COLUMNS, "copies")}
                | {
                    "anchor": anchors.view(np.int64),
                    "digest": _hash_segments(texts.values, starts, lengths),
                    "start": (starts - texts.bounds[rows]).astype(np.int32),
                    "length": lengths.astype(np.int32),
                    "anchor_at": (positions - starts).astype(np.int32),
                }
            )

    def _scan(self, batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "anchor"):
            # Two copies of a segment are enough to detect a repeat. Only the first is reported.
            row_indices = np.repeat(
                np.arange(len(batch)), np.minimum(batch["copies"], 2)
            )
            batch = batch.take(row_indices)
            is_first_copy = changes(row_indices)
            segments = RaggedArray.of_bytes(batch["text"])
            bucket_ids = np.cumsum(changes(batch["anchor"].to_numpy()))
            anchor_offsets = batch["anchor_at"].to_numpy()
            suffixes = build_suffix_array(
                segments, bucket_ids, anchor_offsets, self.min_length
            )

            suffix_indices, lengths = (
                _find_all_occurrences if self.nested else _find_outermost_occurrences
            )(suffixes)
            output_mask = is_first_copy[suffixes.segment[suffix_indices]]
            suffix_indices = suffix_indices[output_mask]
            lengths = lengths[output_mask]
            rows = suffixes.segment[suffix_indices]
            offsets = suffixes.start[suffix_indices]
            starts = segments.bounds[rows] + offsets
            yield pa.record_batch(
                {
                    "anchor": batch["anchor"].take(rows),
                    "digest": batch["digest"].take(rows),
                    "offset": offsets.astype(np.int32),
                    "repeat_length": lengths.astype(np.int32),
                    "repeat_id": _hash_segments(segments.values, starts, lengths),
                }
            )


def _fetch_segments(batches: Batches) -> Batches:
    for batch in batches:
        texts = RaggedArray.of_bytes(batch["text"])
        segment_lists = batch["segments"]
        segments = pa.RecordBatch.from_struct_array(segment_lists.flatten())
        starts = (
            np.repeat(texts.bounds[:-1], segment_lists.value_lengths())
            + segments["start"].to_numpy()
        )
        spans = zip(starts.tolist(), (starts + segments["length"].to_numpy()).tolist())
        data = texts.values.tobytes()
        contents = pa.array([data[start:stop] for start, stop in spans], pa.binary())
        yield segments.drop_columns(["start", "length"]).append_column("text", contents)


def _find_all_occurrences(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix index and length of every occurrence of every maximal repeat."""
    lengths, starts, stops = (
        np.array(list(find_maximal_repeats(suffixes)), np.int64).reshape(-1, 3).T
    )
    counts = stops - starts
    suffix_indices = np.arange(counts.sum()) + np.repeat(
        stops - np.cumsum(counts), counts
    )
    return suffix_indices, np.repeat(lengths, counts)


def _find_outermost_occurrences(suffixes: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Like ``_find_all_occurrences``, but skip nested occurrences without materializing them."""
    max_lengths = np.zeros(len(suffixes.segment), np.int64)
    for length, start, stop in reversed(list(find_maximal_repeats(suffixes))):
        max_lengths[start:stop] = length
    suffix_indices = np.lexsort((suffixes.start, suffixes.segment))
    ends = ((suffixes.segment << 32) + suffixes.start + max_lengths)[suffix_indices]
    suffix_indices = suffix_indices[changes(np.maximum.accumulate(ends))]
    return suffix_indices, max_lengths[suffix_indices]
