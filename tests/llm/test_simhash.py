import random
import re
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from flintwork.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    find_near_duplicate_edges,
    find_near_pairs,
)
from flintwork.operators.graph.components import find_component_roots
from tests.llm.corpus import EDGE_CASE_ROWS, make_document_rows, documents, prose
from tests.support import assert_rows_equal, make_dataframe, get_physical_plan, settings

LONG_TEXT = prose(1, 4000)
TEXTS = [
    LONG_TEXT,
    LONG_TEXT.upper(),
    f"{LONG_TEXT} appendix",
    prose(2),
    prose(2),
    "One",
    "one two",
    "É two",
    "é two",
    "a b a b",
]


def brute_force_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


def brute_force_roots(fingerprints, max_distance):
    values = np.array(sorted(set(fingerprints)), np.int64)
    adjacency = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= max_distance
    )
    roots = np.arange(len(values))
    while (
        (next_roots := np.where(adjacency, roots, len(values)).min(axis=1)) != roots
    ).any():
        roots = next_roots
    return dict(zip(values.tolist(), values[roots].tolist()))


def make_clustered_fingerprints(size):
    """Generate fingerprints within a few bit flips of one centre, so that many fall into the same cells."""
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    return [
        centre ^ sum(1 << bit for bit in rng.sample(range(40, 64), rng.randint(2, 7)))
        for _ in range(size)
    ]


def test_pivot_pruning_preserves_all_near_pairs():
    fingerprints = np.array(make_clustered_fingerprints(600), np.uint64)
    cells = np.arange(600) // 250
    pivots = np.random.default_rng(1).integers(0, 2**64, 16, np.uint64)
    adjacency = (np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 3) & (
        cells[:, None] == cells
    )
    pairs = np.sort(find_near_pairs(cells, fingerprints, pivots, 3), axis=0)
    assert sorted(pairs.T.tolist()) == np.argwhere(np.triu(adjacency, 1)).tolist()


@pytest.mark.parametrize("max_distance", [0, 2])
def test_splitting_oversized_cells_preserves_connected_components(spark, max_distance):
    fingerprints = list(map(signed, make_clustered_fingerprints(1200)))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges_df = find_near_duplicate_edges(
            make_dataframe(spark, [(f,) for f in fingerprints], "fingerprint bigint"),
            max_distance,
            max_cell=40,
        )
        roots_df = find_component_roots(edges_df)
    assert_rows_equal(
        roots_df,
        [
            pair
            for pair in brute_force_roots(fingerprints, max_distance).items()
            if pair[0] != pair[1]
        ],
    )


def test_connected_components_of_path_and_star_graphs(spark, as_if_large):
    edges = [
        *pairwise(range(20)),
        *((leaf, 999) for leaf in range(100, 400)),
        (100, 999),
    ]
    expected = [
        *((node, 0) for node in range(1, 20)),
        *((node, 100) for node in (*range(101, 400), 999)),
    ]
    assert_rows_equal(
        find_component_roots(make_dataframe(spark, edges, "low bigint, high bigint")),
        expected,
    )


def test_groups_match_brute_force_with_edge_case_rows(spark):
    members = [
        (row[0], brute_force_fingerprint(row[1]))
        for row in make_document_rows(TEXTS, EDGE_CASE_ROWS)
    ]
    roots = brute_force_roots([fingerprint for _, fingerprint in members], 2)
    min_id_by_root = {
        r: min((i for i, f in members if roots[f] == r and i is not None), default=None)
        for r in roots
    }
    expected = [
        (doc_id, fingerprint, min_id_by_root[roots[fingerprint]])
        for doc_id, fingerprint in members
    ]
    assert [row[2] for row in expected[:5]] == [0, 0, 0, 3, 3]
    assert_rows_equal(
        group_near_duplicates(documents(spark, TEXTS, EDGE_CASE_ROWS)), expected
    )


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(spark, TEXTS, EDGE_CASE_ROWS)
    rows = docs_df.collect()
    duplicate_indices = {1, 2, 4, *(len(TEXTS) + i for i in (1, 2, 4, 8))}
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df,
        [row for i, row in enumerate(rows) if i not in duplicate_indices],
    )


def test_deduplication_shuffles_texts_once(spark, as_if_large):
    plan = get_physical_plan(drop_near_duplicates(documents(spark, TEXTS[3:5])))
    plan_above_scan = plan[: plan.index("LocalTableScan")]
    assert plan_above_scan.count("Exchange") == 1


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark)).count() == 0
