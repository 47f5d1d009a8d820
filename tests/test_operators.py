"""Test the generic operators against brute-force reference implementations on generated data."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.model import BIGINT, TEXT
from starloom.operators.components import connected_components
from starloom.operators.frequencies import most_frequent
from starloom.operators.merge import (
    detect_changes,
    greatest_per_key,
    upsert,
    semi_join_keys,
    anti_join_keys,
)
from starloom.operators.numbering import (
    with_group_row_number,
    with_surrogate_keys,
    with_global_row_number,
    with_unique_ids,
)
from starloom.operators.pagerank import bipartite_pagerank
from starloom.operators.prefilter import likely_matches, with_likely_match
from starloom.storage.scratch import ScratchDir
from starloom.table import Table, column
from tests.support import create_df, collect_sorted_rows

ITEMS = Table(
    "items",
    (
        column("id", BIGINT),
        column("key", TEXT),
        column("value", TEXT),
        column("mark", TEXT),
    ),
    id_column="id",
    natural_key=("key",),
    attributes=("value",),
)

texts = st.sampled_from([None, "", "a", "A", "b"])
pairs = st.lists(st.tuples(texts, texts), max_size=12)


@settings(
    max_examples=15,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(stored=pairs, incoming=pairs)
def test_upsert_matches_row_by_row_merge(spark, stored, incoming):
    max_by_key = {}
    for key, value in sorted(
        incoming, key=lambda pair: (pair[1] is not None, pair[1] or "")
    ):
        if key is not None:
            max_by_key[key] = value
    expected = [
        (
            (row_id, key, max_by_key[key], "new")
            if key in max_by_key
            else (row_id, key, value, "old")
        )
        for row_id, (key, value) in enumerate(stored)
    ]
    unmatched = {pair for pair in max_by_key.items() if pair[0] not in dict(stored)}
    null_key_pairs = {pair for pair in incoming if pair[0] is None}
    expected += [(None, *pair, "new") for pair in unmatched | null_key_pairs]

    rows = [(row_id, *pair, "old") for row_id, pair in enumerate(stored)]
    target_df = create_df(
        spark, "id bigint, key string, value string, mark string", rows
    )
    source_df = create_df(spark, "key string, value string", incoming)
    deduplicated_df = greatest_per_key(source_df, ["key"], ["value"])
    changes_df = detect_changes(ITEMS, target_df, deduplicated_df)
    merged = upsert(
        ITEMS, target_df, changes_df, last_id=100, marks={"mark": F.lit("new")}
    ).collect()
    assert len({row.id for row in merged}) == len(merged)
    actual = [(row.id if row.id <= 100 else None, *row[1:]) for row in merged]
    assert Counter(actual) == Counter(expected)


def test_semi_and_anti_joins_are_null_safe(spark):
    df = create_df(spark, "a int, b string", [(1, None), (1, "x"), (2, None)])
    keys_df = create_df(spark, "a int, b string", [(1, None)])
    assert collect_sorted_rows(semi_join_keys(df, keys_df)) == [(1, None)]
    assert collect_sorted_rows(anti_join_keys(df, keys_df)) == [(1, "x"), (2, None)]


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    results = []
    for num_partitions in (1, 7):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        df = spark.range(0, 150_000, 1, num_partitions).select(
            (F.col("id") % 100_000).alias("key")
        )
        results.append(
            collect_sorted_rows(
                with_surrogate_keys(df, "id", 2**40, ["key"]), "id", "key"
            )
        )
    assert results[0] == results[1]
    assert len(dict(results[0])) == 150_000 and results[0][0][0] > 2**40


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_follow_sort_order_across_partitions(spark, configure, partitions):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": partitions})
    rng = Random(1)
    rows = [
        (min(rng.randrange(9), 4), value) for value in rng.sample(range(9000), 2000)
    ]
    numbered_df = with_global_row_number(
        create_df(spark, "g int, v int", rows), ["g", F.desc("v")], "overall"
    )
    numbered_df = with_group_row_number(numbered_df, ["g"], "overall", "within")

    expected, group_counts = [], Counter()
    for row_number, (group, value) in enumerate(
        sorted(rows, key=lambda row: (row[0], -row[1])), 1
    ):
        group_counts[group] += 1
        expected.append((row_number, group_counts[group], group, value))
    assert collect_sorted_rows(numbered_df, "overall", "within", "g", "v") == expected


def test_generated_ids_are_unique_and_stable_across_reads(spark):
    skewed_df = spark.range(0, 5000, 1, 7).filter("id < 30 OR id > 2500")
    numbered_df = with_unique_ids(skewed_df, "serial", ScratchDir(spark))
    rows = collect_sorted_rows(numbered_df, "serial", "id")
    assert len(dict(rows)) == skewed_df.count() and rows[0][0] >= 1
    assert collect_sorted_rows(numbered_df.filter("id > 4000"), "serial", "id") == [
        r for r in rows if r[1] > 4000
    ]


def test_most_frequent_ignores_nulls_and_breaks_ties_by_lowest_value(spark):
    rows = [
        (1, 9),
        (1, 9),
        (1, 2),
        (2, 5),
        (2, -5),
        (3, None),
        (3, None),
        (3, 7),
        (4, None),
    ]
    counts_df = create_df(spark, "g int, v int", rows).groupBy("g", "v").count()
    modes_df = counts_df.groupBy("g").agg(most_frequent("v"))
    assert collect_sorted_rows(modes_df) == [(1, 9), (2, -5), (3, 7), (4, None)]


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).select(F.nullif("id", F.lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key % 10 = 0")
    flagged_df = with_likely_match(df, keys_df, ["key"], "likely")
    candidates = collect_sorted_rows(likely_matches(df, keys_df, ["key"]))
    assert (
        flagged_df.count() == 200_000
        and collect_sorted_rows(flagged_df.filter("likely"), "key") == candidates
    )
    assert (
        set(collect_sorted_rows(keys_df)) <= set(candidates)
        and len(candidates) < 20_200
    )


def test_connected_components_on_long_chain_hub_and_small_groups(spark):
    chain = Random(2).sample(range(600), 600)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(1001, 1400))]
    edges += [(-1, -2), (-2, -1), (-2, -3), (-3, -1), (-9, -9)]
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(create_df(spark, "a long, b long", edges))
    ):
        nodes_by_component[component].add(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    expected = [{-9}, {-1, -2, -3}, set(range(1000, 1400)), set(chain)]
    assert sorted(nodes_by_component.values(), key=len) == expected


def test_pagerank_matches_exact_solution_within_tolerance(spark):
    rng = Random(3)
    weights = Counter(
        (int(rng.random() ** 3 * 40), rng.randrange(200)) for _ in range(900)
    )
    # Add the slowest cases to converge: a chain, a component with skewed weights and an isolated pair.
    weights.update((40 + step // 2, 200 + (step + 1) // 2) for step in range(30))
    weights.update({(60, 230): 5000, (61, 230): 1, (61, 231): 1, (62, 232): 1})

    adjacency = np.zeros((303, 303))
    for (left, right), weight in weights.items():
        adjacency[left, 70 + right] = adjacency[70 + right, left] = weight
    transition_matrix = adjacency / np.maximum(adjacency.sum(axis=0), 1)
    exact_scores = np.linalg.solve(
        np.eye(303) - 0.85 * transition_matrix, np.full(303, 0.15)
    )

    edges_df = create_df(
        spark,
        "l long, r long, weight long",
        [(*pair, n) for pair, n in weights.items()],
    )
    scores = dict(
        collect_sorted_rows(bipartite_pagerank(edges_df, "l", "r", tolerance=0.002))
    )
    assert scores == pytest.approx(
        {left: exact_scores[left] for left, _ in weights}, rel=0.002
    )


def edit_distance(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        previous, row = row, [i]
        for j, b in enumerate(y, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]
