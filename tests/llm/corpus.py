"""Helpers for building and checking small synthetic test corpora."""

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df

# Names that the operators use for temporary columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "Version",
    "computed",
    "count",
    "copies",
    "node",
    "start",
    "spans",
    "accepted",
    "hash",
    "words",
    "digest",
    "bytes",
    "chunk",
    "a.b",
)


def random_text(
    seed, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéñ"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_words(text: str, positions, seed="") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"other{seed}x{position}"
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, and duplicate ids and rows."""
    duplicate_text = random_text("twice", 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, "?!"),
        (None, None),
        (None, random_text("no id", 70)),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, random_text("one of an id", 50)),
        (9006, random_text("another of an id", 50)),
        (-9007, "\x00 \N{GRINNING FACE} \N{KELVIN SIGN}İß <s> <|endoftext|> 漢字"),
        (9008, random_text("long", 40_000)),
    ]


def create_documents_df(spark, rows):
    """Create a DataFrame of ``doc_id`` and ``text`` rows, adding the ``CONFLICTING_COLUMNS``."""
    docs = create_df(spark, "doc_id long, text string", rows)
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_columns_preserved(df):
    distinct_rows = (
        df.select(*(F.col(f"`{name}`") for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert [tuple(row) for row in distinct_rows] == [CONFLICTING_COLUMNS]


def row_counter(df, *columns) -> Counter:
    """Collect rows into a Counter for order-independent comparison, converting lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, (df.select(*columns) if columns else df).collect()))


def read_stored_rows(location: str, table: str, *columns) -> list[tuple]:
    arrow_table = pq.read_table(f"{location}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def write_corpus(output_dir: Path, documents=(), pages=(), benchmark=()) -> str:
    """Write the three corpus tables as Parquet. Rows are tuples; omitted trailing values are null."""
    int_type, string_type = pa.int64(), pa.string()
    metadata_columns = dict(lang=string_type, source=string_type, n_chars=int_type)
    tables = {
        "documents": (
            documents,
            dict(doc_id=int_type, text=string_type) | metadata_columns,
        ),
        "pages": (pages, dict(page_id=int_type, url=string_type, html=string_type)),
        "benchmark": (benchmark, dict(item_id=int_type, text=string_type)),
    }
    for name, (rows, columns) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def split_words(text: str | None) -> list[str]:
    separators = r"\x00-\x2f\x3a-\x60\x7b-\xbf -ⁿ　-〿"
    return re.findall(f"[^{separators}]+", (text or "").lower())
