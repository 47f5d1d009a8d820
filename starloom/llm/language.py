"""Language identification by cross-parsing.

A text is greedily parsed into the longest phrases that occur in a sample of each language. The
phrase count, times the logarithm of the sample length, estimates the cross entropy between the two
(Ziv and Merhav, "A measure of relative entropy between individual sequences", 1993). The language
with the lowest normalised phrase count is predicted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import RaggedArray, changes, make_struct_array
from starloom.llm.documents import unique_column_name, with_arrow_columns
from starloom.llm.runtime import Workspace
from starloom.llm.suffix_automaton import PADDING, SuffixAutomaton

UNDETERMINED = "und"
SAMPLE_ROWS = 512
EXCERPT_CHARS = 256
MAX_LANGUAGES = 200
MIN_SCORE = 0.3

_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b >= 0x80 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)
# Texts are split into lanes of this many bytes for vectorized parsing. Each starts a new phrase.
LANE_BYTES = 512

_AUTOMATA_SCHEMA = (
    "lang string, text_length long, source binary, byte binary, target binary"
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and confidence score for each text."""
        if not self.automata:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        lanes, text_indices = _split_into_lanes(normalize_letters(texts))
        automata = list(self.automata.values())

        def sum_by_text(counts: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, counts, len(texts))

        phrase_counts = np.array(
            [sum_by_text(automaton.count_phrases(lanes)) for automaton in automata]
        )
        weights = np.log([automaton.text_length + 1 for automaton in automata])
        costs = phrase_counts * (weights / weights.max())[:, None]
        predictions = costs.argmin(axis=0)
        confidence = 1 / np.exp(costs.min(axis=0) - costs).sum(axis=0)

        letter_counts = (lanes > _SPACE).sum(axis=0)
        unseen_counts = np.zeros(len(text_indices))
        for lang_index in np.unique(predictions):
            is_unseen = np.arange(256) > _SPACE
            is_unseen[automata[lang_index].alphabet] = False
            lane_mask = predictions[text_indices] == lang_index
            unseen_counts[lane_mask] = is_unseen[lanes[:, lane_mask]].sum(axis=0)
        coverage = 1 - sum_by_text(unseen_counts) / np.maximum(
            sum_by_text(letter_counts), 1
        )

        languages = np.array(list(self.automata), object)
        has_letter = _has_letter(texts)
        return (
            np.where(has_letter, languages[predictions], UNDETERMINED),
            has_letter * confidence * coverage,
        )


def train_language_model(
    labelled_df: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    excerpt_chars: int = EXCERPT_CHARS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

    Each language is trained on at most ``sample_rows`` distinct texts, sampled by hash, using an
    excerpt of ``excerpt_chars`` at a pseudorandom offset in each. The defaults limit each automaton
    to about 3 MB. Raises ``ValueError`` if there are more than ``max_languages`` distinct labels.
    """
    valid_df = labelled_df.select(F.col("lang").cast("string"), "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    )
    with Workspace(labelled_df.sparkSession) as workspace:
        text_counts = workspace.materialize(
            valid_df.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
        )
        if text_counts.count() > max_languages:
            raise ValueError(f"The labels name more than {max_languages} languages")
        sample = _sample_excerpts(
            valid_df.join(F.broadcast(text_counts), "lang"), sample_rows, excerpt_chars
        )
        automaton_rows = (
            sample.groupBy("lang")
            .applyInArrow(_build_automaton, _AUTOMATA_SCHEMA)
            .collect()
        )
    return LanguageModel(
        {
            row.lang: SuffixAutomaton(
                row.text_length,
                np.frombuffer(row.source, np.int32),
                np.frombuffer(row.byte, np.uint8),
                np.frombuffer(row.target, np.int32),
            )
            for row in sorted(automaton_rows)
        }
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` by classifying each full text independently, with no shuffle.

    The score ranges from 0 to 1. It decreases as the margin over other languages narrows, and with
    the fraction of letters missing from the predicted language's sample. Ties are broken by
    language name. Null texts and texts without letters get ``und`` with score 0, as does every text
    if the model is empty.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = broadcast_model.value.predict(texts)
        return make_struct_array(
            lang_pred=pa.array(languages, pa.string()), score=scores
        )

    return with_arrow_columns(docs, predict, "lang_pred string, score double", "text")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose language score is at least ``min_score``.

    If the model is empty, only texts without letters are filtered out.
    """
    if not model.automata:
        return docs.filter(F.col("text").rlike(_LETTER_PATTERN))
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    flag_col = unique_column_name(docs, "accepted")

    def flag_accepted(texts: pa.Array) -> pa.Array:
        _, scores = broadcast_model.value.predict(texts)
        return make_struct_array(
            **{flag_col: _has_letter(texts) & (scores >= min_score)}
        )

    return (
        with_arrow_columns(docs, flag_accepted, f"{flag_col} boolean", "text")
        .filter(flag_col)
        .drop(flag_col)
    )


def normalize_letters(texts: pa.Array) -> RaggedArray:
    """Return lowercased bytes, with each run of non-letter ASCII characters collapsed to a space."""
    lowercased = RaggedArray.of_bytes(pc.utf8_lower(texts))
    normalized = _BYTE_NORMALIZATION_TABLE[lowercased.values]
    is_repeated_space = (normalized == _SPACE) & ~changes(normalized)
    is_repeated_space[lowercased.bounds[:-1][lowercased.lengths > 0]] = False
    dropped_before = np.searchsorted(
        np.flatnonzero(is_repeated_space), lowercased.bounds
    )
    return RaggedArray(
        normalized[~is_repeated_space], lowercased.bounds - dropped_before
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return np.asarray(pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False))


def _split_into_lanes(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded byte matrix with one column per lane, and the text index of each lane."""
    lane_counts = -(-texts.lengths // LANE_BYTES)
    text_indices = np.repeat(np.arange(len(lane_counts)), lane_counts)
    lane_index_in_text = (
        np.arange(len(text_indices))
        - (np.cumsum(lane_counts) - lane_counts)[text_indices]
    )
    remaining_bytes = texts.lengths[text_indices] - lane_index_in_text * LANE_BYTES
    lanes = np.full((len(text_indices), LANE_BYTES), PADDING, np.uint8)
    lanes[np.arange(LANE_BYTES) < remaining_bytes[:, None]] = texts.values
    return np.ascontiguousarray(lanes.T), text_indices


def _sample_excerpts(
    labelled_df: DataFrame, sample_rows: int, excerpt_chars: int
) -> DataFrame:
    # Downsample by hash first to avoid shuffling all of a language's rows to a single task.
    text_hash = F.xxhash64("text")
    sampled_df = labelled_df.filter(
        F.pmod(text_hash, F.greatest("texts", F.lit(1))) < 2 * sample_rows
    )
    start = (
        F.pmod(
            F.xxhash64(text_hash),
            F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1)),
        )
        + 1
    )
    excerpts = sampled_df.select(
        "lang", F.substring("text", start.cast("int"), excerpt_chars).alias("text")
    )
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(text_hash, "text")
    )
    return (
        excerpts.distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= sample_rows)
    )


def _build_automaton(sample: pa.Table) -> pa.Table:
    text = " ".join(sample.sort_by("place")["text"].to_pylist())
    length, *edges = SuffixAutomaton.of(
        normalize_letters(pa.array([text])).values.tobytes()
    )
    values = sample["lang"][0].as_py(), length, *(column.tobytes() for column in edges)
    return pa.table([[value] for value in values], ["lang", *SuffixAutomaton._fields])
