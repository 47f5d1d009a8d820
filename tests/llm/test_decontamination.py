"""Test spaced-seed decontamination against a brute-force sliding-window reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from starloom.llm.decontamination import (
    SEED_MASKS,
    MIN_MATCHES,
    WINDOW_WORDS,
    drop_contaminated,
    with_contamination,
)
from starloom.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    assert_columns_preserved,
    row_counter,
    create_documents_df,
    edge_case_rows,
    split_words,
    random_text,
    read_stored_rows,
    replace_words,
)
from tests.support import create_df


def brute_force_matching_items(text, items) -> set:
    positions_by_word = defaultdict(list)
    matched_ids = set()
    for text_pos, word in enumerate(split_words(text)):
        positions_by_word[word].append(text_pos)
    for item_id, item in items:
        words = split_words(item)
        diagonals = defaultdict(list)
        for item_pos, word in enumerate(words):
            for text_pos in positions_by_word[word]:
                diagonals[text_pos - item_pos].append(item_pos)
        required_matches = max(min(MIN_MATCHES, len(words)), 7)
        for matches in diagonals.values():
            if any(
                last - first < WINDOW_WORDS
                for first, last in zip(matches, matches[required_matches - 1 :])
            ):
                matched_ids.add(item_id)
    return matched_ids


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id long, text string", items)


def test_seed_masks_tolerate_all_allowed_substitutions():
    placements = [
        {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for shift in range(WINDOW_WORDS - len(mask) + 1)
    ]
    for replaced_positions in combinations(
        range(WINDOW_WORDS), WINDOW_WORDS - MIN_MATCHES
    ):
        assert any(placement.isdisjoint(replaced_positions) for placement in placements)


def test_query_matches_brute_force(spark, corpus):
    items = read_stored_rows(corpus, "benchmark", "item_id", "text")
    rows = read_stored_rows(corpus, "documents", "doc_id", "text")
    expected = [
        (doc_id, brute_force_matching_items(text, items)) for doc_id, text in rows
    ]
    result = benchmark_contamination(spark, corpus)
    assert row_counter(result, "doc_id", "contaminated", "n_items") == Counter(
        (doc_id, bool(ids), len(ids)) for doc_id, ids in expected
    )


def test_matches_brute_force_with_word_substitutions(spark):
    rng, rows = random.Random(6), []
    items = [
        (size, random_text(size, size))
        for size in (3, 6, 7, 12, 13, 14, 16, 17, 25, 40)
    ]
    for doc_id in range(600):
        size, item = rng.choice(items)
        edited_item = replace_words(
            item, rng.sample(range(size), rng.randint(0, size // 3))
        )
        prefix = random_text("a", doc_id % 3 * 9)
        suffix = random_text("b", doc_id % 2 * 20)
        rows.append((doc_id, f"{prefix} {edited_item} {suffix}"))
    result = with_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    actual = {
        row.doc_id: {overlap.item_id for overlap in row.overlaps}
        for row in result.collect()
    }
    assert actual == {
        doc_id: brute_force_matching_items(text, items) for doc_id, text in rows
    }
    assert 100 < sum(map(bool, actual.values())) < 500


def test_locates_overlaps_and_drops_contaminated_documents(spark):
    item = random_text("item", 30)
    perturbed_item = replace_words(item, [7, 14, 21]).upper().replace(" ", ",\n")
    docs = create_documents_df(
        spark,
        [*edge_case_rows(), (1, f"{random_text(1, 20_000)} {perturbed_item} end")],
    )
    items = create_benchmark_df(spark, [(None, item), (2, None)])
    contaminated_df = with_contamination(docs, items).filter("contaminated")
    assert row_counter(contaminated_df, "doc_id", "overlaps") == {
        (1, ((20_000, 20_030, None),)): 1
    }
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns and row_counter(
        clean_df, "doc_id", "text"
    ) == Counter(edge_case_rows())
    assert_columns_preserved(clean_df)
    assert (
        drop_contaminated(docs, create_benchmark_df(spark, [])).count() == docs.count()
    )
