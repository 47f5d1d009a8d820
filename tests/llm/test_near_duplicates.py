"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.hashing import word_hashes
from starloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from starloom.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    assert_columns_preserved,
    row_counter,
    create_documents_df,
    split_words,
    random_text,
    read_stored_rows,
    replace_words,
)
from tests.tasks import recording


def brute_force_clusters(rows) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = split_words(text)
        shingles = {
            tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, 1))
        }
        shingle_sets.append(shingles if words else {text or ""})
    link_counts = Counter()
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts.update((a, b))
            if clusters[a] is not clusters[b]:
                for member in (merged := clusters[a] | clusters[b]):
                    clusters[member] = merged
    doc_ids = [doc_id for doc_id, _ in rows]
    cluster_ids = [
        min({doc_ids[n] for n in members} - {None}, default=None)
        for members in clusters
    ]
    return Counter(
        (doc_ids[n], cluster_ids[n], link_counts[n]) for n in range(len(rows))
    )


@given(
    st.lists(st.none() | st.text("aB1é漢 ,_—«、", max_size=200) | st.just("long" * 40))
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = word_hashes(pa.array(texts, pa.string()))
    assert list(hashes.lengths) == [len(split_words(text)) for text in texts]
    words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


def test_query_matches_brute_force(spark, corpus):
    rows = read_stored_rows(corpus, "documents", "doc_id", "text")
    assert row_counter(near_duplicate_classes(spark, corpus)) == brute_force_clusters(
        rows
    )


def test_large_clusters_chains_and_shared_passages_match_brute_force(spark):
    rng = random.Random(5)
    original = random_text("original", 110)
    chain = random_text("chain", 400).split()
    texts = [original] * 100
    texts += [
        replace_words(original, rng.sample(range(110), 1 + n % 2), n)
        for n in range(150)
    ]
    texts += [" ".join(chain[pos : pos + 100]) for pos in range(0, 300, 6)]
    texts += [f"{random_text('passage', 60)} {random_text(n, 30)}" for n in range(80)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs_df = create_documents_df(spark, rows)
    expected = brute_force_clusters(rows)
    result_df = cluster_near_duplicates(docs_df, recall=0.9999, bucket_size=16)
    assert row_counter(result_df, "doc_id", "class_id", "n_links") == expected
    cluster_sizes = row_counter(result_df, "class_id", "class_size")
    assert all(
        size == member_count for (_, size), member_count in cluster_sizes.items()
    )
    deduplicated_df = drop_near_duplicates(docs_df, recall=0.9999, bucket_size=16)
    assert row_counter(deduplicated_df, "doc_id") == {
        (class_id,): 1 for _, class_id, _ in expected
    }


def test_links_all_template_variants_without_quadratic_shuffle(spark, tmp_path):
    template = random_text("template", 120)
    num_variants = 3_000
    rows = [(n, replace_words(template, [n % 120], n)) for n in range(num_variants)]
    with recording(spark, tmp_path / "log") as metrics:
        result_df = cluster_near_duplicates(
            create_documents_df(spark, rows), bucket_size=2
        )
    assert row_counter(result_df, "class_id", "n_links") == {
        (0, num_variants - 1): num_variants
    }
    # An all-pairs comparison in 2x2 tiles would shuffle each text 1,500 times.
    assert metrics.rows_shuffled() < 200 * num_variants


@pytest.mark.parametrize("recall", [0.7, 0.999])
def test_meets_recall_at_threshold_and_links_no_pairs_below_it(spark, recall):
    rows = []
    for n in range(1000):
        words = random_text(n, 54).split()
        rows += [(2 * n, " ".join(words)), (2 * n + 1, " ".join(words[: 44 - n % 2]))]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, rows), recall=recall
    )
    linked_rows = clusters_df.filter("n_links > 0").collect()
    assert all(row.class_id % 4 == 0 for row in linked_rows)
    assert len(linked_rows) / 1000 >= recall - 0.005


def test_keeps_one_row_per_cluster(spark):
    text = random_text("text", 100)
    other_text = random_text("other", 100)
    rows = [
        (None, text),
        (7, text.upper()),
        (5, f"{text} more"),
        (8, other_text),
        (8, other_text),
    ]
    rows += [(9, "few"), (9, "fewer"), (None, "nameless"), (11, None), (10, "")]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert row_counter(deduplicated_df, "doc_id", "text") == Counter(
        [rows[2], rows[3], (9, "few"), (9, "fewer"), (None, "nameless"), (10, "")]
    )
    assert_columns_preserved(deduplicated_df)
