"""Detect benchmark contamination in training texts using spaced seeds, allowing word substitutions.

A text is contaminated if it matches a benchmark item on at least 13 of 16 consecutive words. A seed
is the hash of the words selected by a mask. For any three substitutions among 16 words, at least one
mask avoids them all, so joining texts and items on their seeds has no false negatives. Each seed
includes its surrounding words, so hits can be verified without rereading the text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import RaggedArray
from starloom.llm.documents import KEY_COLUMNS, join_by_key, key_columns
from starloom.llm.hashing import odd_multipliers, word_hashes
from starloom.llm.runtime import Workspace

WINDOW_WORDS = 16
MIN_MATCHES = 13
# A 1 selects a word and a 0 ignores it. Together the masks are lossless for the two values above.
SEED_MASKS = ("1111111", "111010111", "11100100111", "1100010100111")

_SEED_WEIGHT = 7
# A seed's context covers every window that contains the seed.
_LEFT_CONTEXT_WORDS = WINDOW_WORDS - _SEED_WEIGHT
_CONTEXT_WORDS = _LEFT_CONTEXT_WORDS + WINDOW_WORDS
# Cap the Bloom filter of benchmark seeds at 2 ** 21 slots of 64 bits (16 MB).
_MAX_SLOT_BITS = 21
_HITS_PER_BATCH = 1 << 15

_SEEDS_SCHEMA = "seed long, at int, n_words int, context array<int>"


def with_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``overlaps``, the spans that match a benchmark item, and a ``contaminated`` flag.

    ``benchmark`` must have ``item_id`` and ``text``. Each overlap holds the zero-based word range
    [``start``, ``stop``) and the ``item_id``. Case and punctuation are ignored. Items of 7 to 12
    words must match in full. Shorter or null items and texts never match. Duplicate items count
    once, and duplicate documents each receive the overlaps for their text.
    """
    overlap = F.struct("start", "stop", "item_id")
    doc_overlaps = (
        _find_overlaps(docs, benchmark)
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_set(overlap)).alias("overlaps"))
    )
    return join_by_key(docs, doc_overlaps.hint("rebalance"), "left").withColumns(
        {
            "overlaps": F.coalesce("overlaps", F.array()),
            "contaminated": F.isnotnull("overlaps"),
        }
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag, leaving the rest unchanged."""
    return join_by_key(
        docs, _find_overlaps(docs, benchmark).select(*KEY_COLUMNS), "left_anti"
    )


def _find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    with Workspace(spark) as workspace:
        items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
        item_seeds = workspace.materialize(
            items.mapInArrow(
                partial(_extract_seeds, None), f"item_id long, {_SEEDS_SCHEMA}"
            ).toDF("item_id", "seed", "item_at", "item_words", "item_context")
        )
        # The Bloom filter only prunes seeds that cannot match before the join. A very large
        # benchmark raises its false positive rate but does not affect the result.
        bloom = spark.sparkContext.broadcast(_build_bloom_filter(item_seeds))
        doc_seeds = docs.select(*key_columns(), "text").mapInArrow(
            partial(_extract_seeds, bloom), f"doc long, version long, {_SEEDS_SCHEMA}"
        )
        diagonal = (F.col("at") - F.col("item_at")).alias("diagonal")
        return Workspace(spark).materialize(
            _verify_hits(doc_seeds.join(item_seeds, "seed"))
            .groupBy(*KEY_COLUMNS, "item_id", diagonal)
            .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        )


def _verify_hits(hits: DataFrame) -> DataFrame:
    """Keep hits with enough matching words in a window, and add the match's ``start`` and ``stop``."""
    match_mask = sum(
        (F.col("context")[pos] == F.col("item_context")[pos]).cast("int") * (1 << pos)
        for pos in range(_CONTEXT_WORDS)
    )
    min_matches = F.least("item_words", F.lit(MIN_MATCHES))
    verified_mask = F.lit(0)
    for shift in range(_LEFT_CONTEXT_WORDS + 1):
        window_bits = F.col("equal").bitwiseAND(((1 << WINDOW_WORDS) - 1) << shift)
        accepted_bits = F.when(
            F.bit_count(window_bits) >= min_matches, window_bits
        ).otherwise(0)
        verified_mask = verified_mask.bitwiseOR(accepted_bits)

    bits = F.col("verified")
    context_start = F.col("at") - _LEFT_CONTEXT_WORDS
    # Wrapping these large expressions in explode stops the optimizer from inlining them at each use.
    return (
        hits.withColumn("equal", F.explode(F.array(match_mask)))
        .withColumn("verified", F.explode(F.array(verified_mask)))
        .filter(bits != 0)
        .withColumn(
            "start", context_start + F.length(F.bin(bits.bitwiseAND(-bits))) - 1
        )
        .withColumn("stop", context_start + F.length(F.bin(bits)))
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's high bits pick a slot, and its low bits pick three bits."""
    slot_bits = min(max(seeds.count().bit_length(), 1), _MAX_SLOT_BITS)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
    )
    populated_slots = (
        seeds.groupBy(F.shiftrightunsigned("seed", 64 - slot_bits).alias("slot"))
        .agg(F.bit_or(F.expr(mask_expr)).alias("bits"))
        .toArrow()
    )
    slots = np.zeros(1 << slot_bits, np.int64)
    slots[populated_slots["slot"].to_numpy()] = populated_slots["bits"].to_numpy()
    return slots.view(np.uint64)


def _might_contain(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    slots = bloom.take((seeds >> (65 - len(bloom).bit_length())).view(np.int64))
    hits = np.flatnonzero((slots >> (seeds & 63) & 1).astype(bool))
    for shift in (6, 12):
        hits = hits[(slots[hits] >> (seeds[hits] >> shift & 63) & 1).astype(bool)]
    return hits


def _extract_seeds(
    bloom: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all seeds for benchmark items, or only those that pass ``bloom`` for training texts."""
    weights = odd_multipliers(_SEED_WEIGHT + len(SEED_MASKS))
    for batch in batches:
        words, id_columns = word_hashes(batch["text"]), batch.drop_columns("text")
        weighted = (
            np.pad(words.values, (0, WINDOW_WORDS)) * weights[:_SEED_WEIGHT, None]
        )
        for mask, salt in zip(SEED_MASKS, weights[_SEED_WEIGHT:]):
            positions = [pos for pos, bit in enumerate(mask) if bit == "1"]
            seeds = sum(
                (
                    row[pos : pos - WINDOW_WORDS]
                    for row, pos in zip(weighted, positions)
                ),
                salt,
            )
            hits = (
                _might_contain(bloom.value, seeds) if bloom else np.arange(len(seeds))
            )
            hits = hits[words.fits(len(mask))[hits]]
            for offset in range(0, len(hits), _HITS_PER_BATCH):
                chunk = hits[offset : offset + _HITS_PER_BATCH]
                rows = words.rows_at(chunk)
                yield pa.record_batch(
                    {
                        name: id_columns[name].take(rows)
                        for name in id_columns.column_names
                    }
                    | {
                        "seed": seeds[chunk].view(np.int64),
                        "at": (chunk - words.bounds[rows]).astype(np.int32),
                        "n_words": words.lengths[rows].astype(np.int32),
                        "context": _extract_contexts(
                            words, chunk, rows, beyond=-1 if bloom else -2
                        ),
                    }
                )


def _extract_contexts(
    words: RaggedArray, hits: np.ndarray, rows: np.ndarray, beyond: int
) -> pa.Array:
    """Return truncated hashes of the words around each hit, padded with ``beyond`` outside the text."""
    positions = hits[:, None] + np.arange(-_LEFT_CONTEXT_WORDS, WINDOW_WORDS)
    in_bounds = (positions >= words.bounds[rows, None]) & (
        positions < words.bounds[rows + 1, None]
    )
    hashes = (words.values.take(positions, mode="clip") >> 33).astype(np.int32)
    hashes[~in_bounds] = beyond
    return RaggedArray(
        hashes.ravel(), np.arange(len(hits) + 1) * _CONTEXT_WORDS
    ).to_arrow()
