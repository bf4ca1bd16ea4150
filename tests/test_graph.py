"""Compare graph algorithms with pure-Python references on long chains, cycles and random graphs."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from packhouse.operators import graph, hierarchy, pack_overlap, set_similarity
from packhouse.runtime import ScratchTable
from tests.support import collect_rows


@pytest.fixture(scope="module")
def parents():
    rng = random.Random(2)
    chain = {i: i - 1 for i in range(1, 300)} | {0: None}
    cycle = {1000 + i: 1000 + (i + 1) % 130 for i in range(130)} | {
        1500: 1000,
        1501: 1500,
    }
    random_graph = {
        i: rng.choice([None, -1, *range(2000, 2060)]) for i in range(2000, 2060)
    }
    return chain | cycle | random_graph | {3000: 3000}


TARGET_NODES = {0, 2001, 2002}


@pytest.fixture(scope="module")
def nodes(spark, parents):
    rows = [
        (node, parent, node in TARGET_NODES or None) for node, parent in parents.items()
    ]
    return spark.createDataFrame(rows, "id long, parent long, is_goal boolean")


def traverse_parents(parents, node, targets=()):
    """Follow parent links and return the visited path and the node that would be visited next."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = None if node in targets else parents[node]
    return path, node


def test_finds_nearest_target_ancestor_at_any_depth(nodes, parents):
    expected = []
    for node in sorted(parents):
        path, next_node = traverse_parents(parents, node, TARGET_NODES)
        match = (path[-1], False, len(path) - 1, path)
        expected.append(
            (
                node,
                *(
                    match
                    if path[-1] in TARGET_NODES
                    else (None, next_node in path, None, None)
                ),
            )
        )
    assert (
        collect_rows(graph.find_nearest_target_ancestor(nodes, with_path=True), "*")
        == expected
    )


def test_find_ancestors_traverses_cycle_once(nodes, parents):
    expected = [(node, traverse_parents(parents, node)[0]) for node in sorted(parents)]
    assert collect_rows(graph.find_ancestors(nodes), "*") == expected


def test_find_cycle_members_returns_only_nodes_on_cycle(nodes, parents):
    expected = [
        (node,)
        for node in sorted(parents)
        if traverse_parents(parents, node)[1] == node
    ]
    assert collect_rows(graph.find_cycle_members(nodes), "id") == expected


def test_connected_components(spark):
    rng = random.Random(3)
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(100, i) for i in range(101, 160)]
        + [(500, 500)]
    )
    edges += [(rng.randrange(200, 300), rng.randrange(300, 400)) for _ in range(120)]
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if group not in overlapping] + [
            edge.union(*overlapping)
        ]

    actual = defaultdict(list)
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    for node, component in collect_rows(components_df, "id", "component"):
        actual[component].append(node)
    assert sorted(actual.values()) == sorted(
        sorted(group) for group in groups if len(group) > 1
    )


def test_containment_matches_breadth_first_search(spark):
    rng = random.Random(4)
    items = [f"Q{i}" for i in range(150)]
    codes = {item: rng.choice("ABC") for item in rng.sample(items, 15)}
    containers = {
        item: set(rng.sample(items, rng.choice([0, 1, 1, 1, 2, 3]))) for item in items
    }
    statements = [(item, "P300", code) for item, code in codes.items()]
    statements += [
        (item, "P131", parent) for item in items for parent in containers[item]
    ]

    expected = []
    for item in sorted(
        item for item in items if containers[item] and item not in codes
    ):
        visited, frontier, hops = {item}, {item}, 0
        while frontier and not frontier & set(codes):
            frontier = {
                parent for node in frontier for parent in containers[node]
            } - visited
            visited, hops = visited | frontier, hops + 1
        nearest = sorted((codes[node], node) for node in frontier & set(codes))
        match = (*nearest[0][::-1], hops) if nearest else (None, None, None)
        expected.append((item, *match, len(nearest)))

    statements_df = spark.createDataFrame(
        statements, "subject string, predicate string, object string"
    )
    assert (
        collect_rows(hierarchy.resolve_statement_containment(statements_df), "*")
        == expected
    )


def test_find_nearest_targets_writes_each_source_once_regardless_of_path_length(
    spark, monkeypatch
):
    scratch_tables = []

    def track_scratch_table(df):
        scratch_tables.append(ScratchTable(df))
        return scratch_tables[-1]

    monkeypatch.setattr(graph, "ScratchTable", track_scratch_table)
    edges = [(i, i - 1, 2, i == 1) for i in range(1, 6)] + [
        (i, 0, 1, True) for i in range(10, 99)
    ]
    edges_df = spark.createDataFrame(
        edges, "source int, target int, hops int, is_goal boolean"
    )
    assert collect_rows(graph.find_nearest_targets(edges_df), "*")[4] == (5, 0, 10)
    assert sum(table.count for table in scratch_tables[1:]) == len(edges)


def test_candidate_pairs_grow_subquadratically_for_packs_with_common_files(spark):
    def count_candidate_pairs(n_packs):
        rng = random.Random(6)
        rows = [
            (pack, 8, content)
            for pack in range(n_packs)
            for content in rng.sample(range(60), 8)
        ]
        ranked_df = spark.createDataFrame(
            rows, "set_id long, size long, hash long"
        ).selectExpr(
            "*", "bigint(row_number() OVER (PARTITION BY set_id ORDER BY hash)) AS rank"
        )
        bucketed_df = set_similarity.assign_buckets(ranked_df, 3, Fraction(3, 5))
        bucket_sizes_df = (
            bucketed_df.groupBy("bucket").pivot("is_smaller", [True, False]).count()
        )
        return bucket_sizes_df.selectExpr("sum(`true` * `false`)").first()[0]

    assert count_candidate_pairs(16_000) < 8 * count_candidate_pairs(2_000) * 2


@pytest.mark.parametrize(
    ("threshold", "pairs_per_row"),
    [(Fraction(3, 5), 32), (Fraction(3, 5), 0), (Fraction(1, 4), 0)],
)
def test_find_similar_packs_matches_brute_force(
    spark, monkeypatch, threshold, pairs_per_row
):
    monkeypatch.setattr(set_similarity, "_PAIRS_PER_ROW", pairs_per_row)
    rng = random.Random(5)
    packs = {
        pack_id: {
            "licence",
            *(int(rng.expovariate(0.25)) for _ in range(rng.randrange(12))),
        }
        for pack_id in range(120)
    }
    packs |= {pack_id: set(rng.sample(range(30, 50), 6)) for pack_id in range(200, 600)}
    packs |= {pack_id + 1000: packs[pack_id % 5] for pack_id in range(12)}
    expected = [
        (a, b, len(shared), len(shared) / len(packs[a] | packs[b]))
        for a, b in combinations(sorted(packs), 2)
        if len(shared := packs[a] & packs[b])
        >= max(3, threshold * len(packs[a] | packs[b]))
    ]
    files = [
        (pack_id, str(content))
        for pack_id, contents in packs.items()
        for content in contents
    ]
    hashed_df = spark.createDataFrame(
        files * 2, "pack_id long, content string"
    ).selectExpr("pack_id", "sha2(content, 256) AS hash", "1 AS n_bytes")
    assert (
        collect_rows(pack_overlap.find_similar_packs(hashed_df, 3, threshold), "*")
        == expected
    )
