"""Compute exact SentencePiece token counts, distributing long documents in chunks.

Splitting a text changes the tokens near the boundary, so adjacent chunks overlap and are merged at
a token that both have at the same offset. This is exact for BPE: a token sequence is the encoding
of its text if and only if every adjacent pair is the encoding of that pair's text, and each pair in
the merged sequence comes from a single chunk's encoding. If two chunks share no token, as in a long
run of one character, the document is retried with a larger overlap. In the worst case, it is
encoded as a single chunk.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from starloom.llm.arrays import make_struct_array
from starloom.llm.documents import (
    KEY_COLUMNS,
    join_by_key,
    key_columns,
    with_arrow_columns,
)
from starloom.llm.runtime import Workspace
from starloom.operators.combine import repartition_for_fanout, union_all

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 128

_OVERLAP_GROWTH_FACTOR = 8
_OVERLAP_TOKENS_TYPE = pa.map_(pa.int64(), pa.int32())


def with_token_counts(
    docs: DataFrame,
    model_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_tokens``, each full text's token count under a local SentencePiece BPE model file.

    BOS and EOS tokens are excluded, and null or empty texts have a count of 0. Texts of up to
    ``chunk_chars`` are counted without a shuffle. Chunk and overlap sizes do not affect the result.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunk_chars and overlap_chars must be positive")
    processor = SentencePieceProcessor(model_proto=Path(model_path).read_bytes())
    model = docs.sparkSession.sparkContext.broadcast(processor)

    def count_tokens(texts: pa.Array) -> pa.Array:
        counts = [len(model.value.encode(text or "")) for text in texts.to_pylist()]
        return make_struct_array(n_tokens=pa.array(counts, pa.int64()))

    is_long = F.zeroifnull(F.length("text")) > chunk_chars
    long_docs = docs.filter(is_long)
    totals = _count_tokens_in_chunks(
        long_docs.select(*key_columns(), "text"), model, chunk_chars, overlap_chars
    )
    short_docs = with_arrow_columns(
        docs.filter(~is_long), count_tokens, "n_tokens long", "text"
    )
    return short_docs.unionByName(join_by_key(long_docs, totals, "inner"))


def _count_tokens_in_chunks(
    texts: DataFrame, model: Broadcast, step: int, overlap: int
) -> DataFrame:
    workspace = Workspace(texts.sparkSession)
    pending = texts
    completed = []
    while True:
        # A chunk's two overlaps must be disjoint, or its merge points could be out of order.
        step = max(step, overlap)
        chunks = pending.mapInArrow(
            partial(_cut, step, overlap),
            "doc long, version long, chunk long, text string",
        )
        encoded = with_arrow_columns(
            repartition_for_fanout(chunks, *KEY_COLUMNS, "chunk"),
            partial(_encode_chunks, model, step, overlap),
            "tokens long, head map<long, int>, tail map<long, int>",
            "text",
        )
        totals = workspace.materialize(
            _merge_chunk_counts(
                encoded.drop("text").dropDuplicates([*KEY_COLUMNS, "chunk"])
            )
        )
        completed.append(totals.filter("aligned").drop("aligned"))
        unaligned = totals.filter(~F.col("aligned"))
        if unaligned.isEmpty():
            return union_all(completed)
        pending = texts.join(unaligned, KEY_COLUMNS, "left_semi")
        overlap = overlap * _OVERLAP_GROWTH_FACTOR


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum chunk token counts per document, subtracting tokens double-counted in the overlaps."""
    previous_tail = F.lag("tail").over(
        Window.partitionBy(*KEY_COLUMNS).orderBy("chunk")
    )
    merge_token = F.array_min(
        F.array_intersect(F.map_keys("before"), F.map_keys("head"))
    )
    overlap_count = F.try_element_at("before", merge_token) + F.try_element_at(
        "head", merge_token
    )
    return (
        chunks.withColumn("before", previous_tail)
        .withColumn("twice", F.when(F.col("chunk") == 0, 0).otherwise(overlap_count))
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sum(F.col("tokens") - F.col("twice")).alias("n_tokens"),
            F.every(F.isnotnull("twice")).alias("aligned"),
        )
    )


def _cut(
    step: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        yield pa.RecordBatch.from_pylist(
            [
                row
                | {
                    "text": row["text"][start : start + step + overlap],
                    "chunk": start // step,
                }
                for row in batch.to_pylist()
                for start in range(0, max(len(row["text"]) - overlap, 1), step)
            ]
        ).select([*KEY_COLUMNS, "chunk", "text"])


def _encode_chunks(
    model: Broadcast, step: int, overlap: int, chunks: pa.Array
) -> pa.Array:
    """Count each chunk's tokens and index its overlap tokens by offset in the overlap and token ID.

    ``head`` maps each key to the number of preceding tokens, and ``tail`` to the number of tokens
    from that one to the end of the chunk.
    """
    counts, heads, tails = [], [], []
    for text in chunks.to_pylist():
        encoding = model.value.encode_as_offset_mapping(text)
        ids, head, tail = encoding["ids"], {}, {}
        for index, (start, stop) in enumerate(encoding["offsets"]):
            # Skip tokens at a chunk boundary: they may contain the model's dummy prefix space or a
            # partially normalised character.
            if 0 < start < stop < overlap:
                head[start << 32 | ids[index]] = index
            elif step < start < stop < step + overlap:
                tail[start - step << 32 | ids[index]] = len(ids) - index
        counts.append(len(ids))
        heads.append(head)
        tails.append(tail)
    return make_struct_array(
        tokens=pa.array(counts, pa.int64()),
        head=pa.array(heads, _OVERLAP_TOKENS_TYPE),
        tail=pa.array(tails, _OVERLAP_TOKENS_TYPE),
    )
