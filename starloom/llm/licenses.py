"""License name and notice detection by diagonal voting, using only built-in DataFrame functions.

The word k-grams of each text are joined to the template k-grams. Each hit votes for a diagonal: its
position in the text minus its position in the template. A verbatim copy puts all its votes on one
diagonal, and each inserted or deleted word shifts the rest to a neighbouring one. Neighbouring
diagonals are merged, and the span that they cover is verified against the template's word order.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.documents import KEY_COLUMNS, join_by_key, key_columns, text_or_empty
from starloom.llm.license_templates import TEMPLATES, LicenseTemplate
from starloom.session import configure_session

GRAM_SIZE = 3
# Broadcast up to this many template k-grams (about 20 MB). Above that, use a shuffle join.
MAX_BROADCAST_GRAMS = 100_000

# Applied after lowercasing A-Z. Every non-alphanumeric ASCII character is a word delimiter.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text: Column) -> Column:
    """Tokenize text into the array of words that match positions refer to."""
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_size: int = GRAM_SIZE,
) -> DataFrame:
    """Add ``licenses``, a sorted array of all matches in each text (empty for null or empty text).

    Each match has zero-based word offsets ``start`` and ``stop`` (exclusive), the ``template``
    index, the ``label`` and a ``score``. The score is the number of template words matched in
    order, divided by the length of the template or the span, whichever is longer. Matches of
    different templates may overlap. Duplicate rows each get the matches for their text.
    """
    configure_session(docs.sparkSession)
    bands = _merge_diagonals(
        _count_diagonal_votes(_find_gram_hits(docs, templates, gram_size))
    )
    match = F.struct("start", "stop", "template", "terms.label", "score")
    matches = (
        _verify_matches(bands)
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(match)).alias("licenses"))
    )
    return join_by_key(docs, matches.hint("rebalance"), "left").withColumn(
        "licenses", F.coalesce("licenses", F.array())
    )


def _build_template_grams(
    templates: Sequence[LicenseTemplate], gram_size: int
) -> list[dict]:
    rows = []
    for template_index, template in enumerate(templates):
        words = re.findall(_WORD_PATTERN, template.text.translate(_LOWER_CASE))
        if not words:
            raise ValueError(f"The template for {template.label} has no words")
        size = min(gram_size, len(words))
        metadata = {
            "label": template.label,
            "size": size,
            "length": len(words),
            "min_score": float(template.min_score),
            "slack": int(len(words) * (1 - template.min_score)),
        }
        rows += [
            {
                "template": template_index,
                "terms": metadata,
                "place": i,
                "expected": words[i : i + size],
            }
            for i in range(len(words) - size + 1)
        ]
    return rows


def _find_gram_hits(
    docs: DataFrame, templates: Sequence[LicenseTemplate], gram_size: int
) -> DataFrame:
    """Return matching k-grams with their text offset (``at``) and template offset (``place``)."""
    rows = _build_template_grams(templates, gram_size)
    if not rows:
        raise ValueError("There are no templates to look for")
    sizes = sorted({row["terms"]["size"] for row in rows})
    # xxhash64 skips nulls, so a template shorter than gram_size hashes only the words it has.
    template_grams = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows)
    ).withColumn("hash", F.xxhash64(*(F.get("expected", i) for i in range(gram_size))))
    if len(rows) <= MAX_BROADCAST_GRAMS:
        template_grams = F.broadcast(template_grams)

    shifted_words = [
        F.slice("words", i + 1, F.size("words")).alias(f"w{i}")
        for i in range(gram_size)
    ]
    gram_words = [F.col(f"gram.w{i}") for i in range(gram_size)]
    return (
        docs.select(*key_columns(), split_words(text_or_empty()).alias("words"))
        .select(
            *KEY_COLUMNS, F.posexplode(F.arrays_zip(*shifted_words)).alias("at", "gram")
        )
        .withColumn(
            "hash",
            F.explode(F.array(*(F.xxhash64(*gram_words[:size]) for size in sizes))),
        )
        .join(template_grams, "hash")
        .filter(
            F.slice(F.array(*gram_words), 1, F.size("expected")) == F.col("expected")
        )
    )


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Collect the votes for each diagonal, with at most one vote per template k-gram."""
    diagonal = (F.col("at") - F.col("place")).alias("diagonal")
    return hits.groupBy(*KEY_COLUMNS, "template", "terms", diagonal).agg(
        F.collect_set(F.struct("place", F.col("at").cast("long").alias("at"))).alias(
            "votes"
        )
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Keep each diagonal whose vote count is a local maximum, and merge in its neighbours' votes.

    Diagonals are neighbours if they differ by at most ``slack``, the number of words a match may
    omit. Exact-match templates have no slack, so each occurrence remains a separate match.
    """
    slack = F.col("terms.slack")
    diagonal = F.col("diagonal")
    cell = F.floor(diagonal / (slack + 1))
    cell_radius = F.least(slack, F.lit(1))
    priority = F.struct(F.size("votes").alias("votes"), (-diagonal).alias("earliness"))
    entry = F.struct("diagonal", priority.alias("strength"), "votes")
    cells = (
        diagonals.withColumn(
            "cell", F.explode(F.sequence(cell - cell_radius, cell + cell_radius))
        )
        .groupBy(*KEY_COLUMNS, "template", "terms", "cell")
        .agg(F.collect_list(entry).alias("near"))
    )
    neighbours = F.filter(
        "near", lambda other: F.abs(other["diagonal"] - diagonal) <= slack
    )
    return (
        cells.select("*", F.inline("near"))
        .filter(cell == F.col("cell"))
        .withColumn("near", neighbours)
        .filter(F.col("strength") == F.array_max("near.strength"))
        .select(
            *KEY_COLUMNS, "template", "terms", F.flatten("near.votes").alias("votes")
        )
    )


def _verify_matches(bands: DataFrame) -> DataFrame:
    """Score each span by the template words matched in order, and filter by ``min_score``."""
    gram_size = F.col("terms.size")

    def make_chain(
        start: Column, stop: Column, template_stop: Column, matched_words: Column
    ) -> Column:
        fields = {
            "start": start,
            "stop": stop,
            "place": template_stop,
            "matched": matched_words,
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def extend_chain(acc: Column, vote: Column) -> Column:
        stop = vote["at"] + gram_size
        template_stop = vote["place"] + gram_size
        added_words = F.least(
            gram_size, stop - acc["stop"], template_stop - acc["place"]
        )
        start = F.coalesce(acc["start"], vote["at"])
        extended = make_chain(start, stop, template_stop, acc["matched"] + added_words)
        return F.when(added_words > 0, extended).otherwise(acc)

    empty_chain = make_chain(F.lit(None), F.lit(0), F.lit(0), F.lit(0))
    max_length = F.greatest("terms.length", F.col("stop") - F.col("start"))
    return (
        bands.select(
            "*",
            F.inline(
                F.array(F.aggregate(F.sort_array("votes"), empty_chain, extend_chain))
            ),
        )
        .withColumn("score", F.col("matched") / max_length)
        .filter(F.col("score") >= F.col("terms.min_score"))
    )
