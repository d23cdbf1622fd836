"""Tests for SimHash blocking and connected components against an all-pairs comparison."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_tuples
from wearwatch.llm import jobs
from wearwatch.llm.components import connected_components
from wearwatch.llm.simhash import find_similar_pairs, find_near_duplicates
from wearwatch.sources.tables import small_table


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def signed(value: int) -> int:
    return value - 2**64 * (value >= 2**63)


def reference_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def reference_duplicate_groups(
    texts: dict[int, str | None],
) -> list[tuple[int, int, int]]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return [
        (i, fingerprints[i], root)
        for i, root in reference_components(fingerprints, edges).items()
    ]


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(0, 256), (2, 256), (2, 12), (3, 100)]
)
def test_each_pair_within_hamming_distance_is_found_once(
    spark, max_distance, bucket_size
):
    rng = random.Random(4)
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for n_members, n_variable_bits in [(400, 9), (60, 64), (60, 30)]:
        centre, variable_bits = rng.getrandbits(64), rng.sample(
            range(64), n_variable_bits
        )
        for _ in range(n_members):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 4)))
            )
    pairs = combinations(sorted(fingerprints, key=signed), 2)
    expected = [
        (signed(a), signed(b)) for a, b in pairs if (a ^ b).bit_count() <= max_distance
    ]
    fingerprints_df = small_table(
        spark, [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    assert (
        collect_tuples(find_similar_pairs(fingerprints_df, max_distance, bucket_size))
        == expected
    )


@pytest.mark.parametrize("links_per_task", [25, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(6)
    nodes = rng.sample(range(-1_000, 1_000), 220)
    edges = [*pairwise(nodes[:40]), *((nodes[40], node) for node in nodes[40:140])]
    edges += [tuple(rng.choices(nodes[140:], k=2)) for _ in range(60)] + edges[:9]
    edges_df = small_table(spark, rng.sample(edges, len(edges)), "x long, y long")
    roots = reference_components(nodes, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert collect_tuples(connected_components(edges_df, links_per_task)) == expected


def test_groups_edge_case_texts_and_transitive_near_duplicates(spark):
    words = generate_text(8, 1_500).split()
    revisions = []
    for step in range(40):
        words[step * 30] = "changed"
        revisions.append(" ".join(words))
    texts = dict(
        enumerate(
            [*revisions[::-1], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "one two", "ONE"]
        )
    )
    expected = [
        (i, signed(fingerprint), root)
        for i, fingerprint, root in reference_duplicate_groups(texts)
    ]
    assert len({fingerprint for _, fingerprint, root in expected if root == 0}) > 2
    rows = [*texts.items(), (None, "one"), (None, "all by itself"), (0, texts[0])]
    actual = collect_tuples(find_near_duplicates(documents(spark, rows)))
    assert actual[2:] == [expected[0], *expected]
    assert {root for _, _, root in actual[:2]} == {
        None,
        40 + EDGE_CASE_TEXTS.index("One"),
    }


def test_sample_corpus_duplicates_match_reference(spark, corpus):
    groups = reference_duplicate_groups(
        {row["doc_id"]: row["text"] for row in read_sample_rows(corpus)}
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", root) for doc_id, fingerprint, root in groups
    ]
    assert collect_tuples(jobs.near_copies(spark, corpus)) == expected
