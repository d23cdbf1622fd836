"""Test that mined rules match brute-force subset counting for any wide-basket threshold."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import force_large_table_paths, collect_tuples
from wearwatch.llm.association_rules import RuleMiner
from wearwatch.sources.tables import small_table

LEAST_COUNT, MIN_CONFIDENCE = 8, 0.75


def random_baskets() -> list[tuple[list[str], bool]]:
    """Generate random baskets, including some duplicates.

    Baskets that contain a planted itemset of one, two or three tokens are usually marked.
    """
    rng, baskets = random.Random(5), []
    for _ in range(300):
        items = sorted(rng.sample("abcdefgh", rng.randint(0, 6)))
        matches_rule = any(set(rule) <= set(items) for rule in ("a", "bc", "def"))
        baskets.append((items, rng.random() < (0.85 if matches_rule else 0.1)))
    return baskets + baskets[:40]


def reference_minimal_rules(
    baskets: list[tuple[list[str], bool]],
) -> list[tuple[list[str], int, int]]:
    n, n_marked = Counter(), Counter()
    for items, marked in baskets:
        subsets = [
            frozenset(s) for k in range(len(items)) for s in combinations(items, k + 1)
        ]
        n.update(subsets)
        n_marked.update(subsets if marked else [])
    rules = [s for s in n if n_marked[s] >= max(LEAST_COUNT, MIN_CONFIDENCE * n[s])]
    return sorted(
        (sorted(s), n[s], n_marked[s]) for s in rules if not any(r < s for r in rules)
    )


@pytest.mark.parametrize(
    ("narrow_tokens", "is_huge"), [(0, False), (4, True), (8, False)]
)
def test_mined_rules_match_brute_force(spark, monkeypatch, narrow_tokens, is_huge):
    if is_huge:
        force_large_table_paths(monkeypatch)
    baskets = random_baskets()
    rows = [
        (i, marked, token)
        for i, (items, marked) in enumerate(baskets)
        for token in items
    ]
    basket_tokens = small_table(spark, rows, "id long, marked boolean, token string")
    mined_rules = RuleMiner(LEAST_COUNT, MIN_CONFIDENCE, narrow_tokens).mine(
        basket_tokens
    )
    expected = reference_minimal_rules(baskets)
    assert {len(tokens) for tokens, _, _ in expected} >= {1, 2, 3}
    assert collect_tuples(mined_rules, "tokens", "n", "n_marked") == expected
