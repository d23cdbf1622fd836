"""Tests for allocating weighted, capacity-limited token budgets and sampling across epochs."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr, lit

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, write_corpus
from tests.support import collect_tuples
from wearwatch.llm import jobs
from wearwatch.llm.mixing import (
    MixtureLevel,
    MixtureRecipe,
    sample_mixture,
    plan_budgets,
)

EXTRA_FIELDS = "kind string, lang string, source string, size long"
WEIGHTS = ({"web": 3, "books": 2}, {"en": 4, None: 0.5, ("books", "de"): 9}, {"s3": 0})


def make_recipe(**options) -> MixtureRecipe:
    columns = ("kind", "lang", "source")
    return MixtureRecipe(
        [MixtureLevel(*level) for level in zip(columns, WEIGHTS, strict=True)],
        **options,
    )


def random_rows() -> list[tuple]:
    rng = random.Random(11)
    return [
        (
            doc_id,
            None,
            rng.choices(["web", "books", None], [20, 2, 1])[0],
            rng.choices(["en", "de", None], [5, 4, 1])[0],
            rng.choices(["s1", "s2", "s3", None], [10, 2, 2, 1])[0],
            rng.choice([0, 1, 7, 40, 300]),
        )
        for doc_id in range(900)
    ]


def reference_budgets(
    budget: Fraction, capacities: dict[tuple, int], path: tuple = ()
) -> dict:
    """Allocate the budget recursively by weighted water-filling, up to each child's capacity."""
    if len(path) == len(WEIGHTS):
        return {path: budget}
    child_capacities = Counter()
    level_weights = WEIGHTS[len(path)]
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            child_capacities[leaf[: len(path) + 1]] += capacity
    weights = {
        child: Fraction(level_weights.get(child, level_weights.get(child[-1], 1)))
        for child in child_capacities
    }
    allocated = dict.fromkeys(child_capacities, Fraction(0))
    while remaining := budget - sum(allocated.values()):
        unsaturated = [
            child
            for child in child_capacities
            if allocated[child] < child_capacities[child]
        ]
        for child in unsaturated:
            share = remaining * weights[child] / sum(map(weights.get, unsaturated))
            allocated[child] = min(allocated[child] + share, child_capacities[child])
    subtree_budgets = (
        reference_budgets(share, capacities, child)
        for child, share in allocated.items()
    )
    return {leaf: share for shares in subtree_budgets for leaf, share in shares.items()}


def test_shortfall_is_redistributed_to_siblings_first(spark):
    leaves = [
        ("books", "en", "s1", 10),
        ("books", "en", "s2", 1_000),
        ("books", "de", "s1", 90),
    ]
    leaves += [("web", "en", "s1", 9_000), ("web", "en", "s3", 9_000)]
    docs = documents(
        spark, [(i, None, *leaf) for i, leaf in enumerate(leaves)], EXTRA_FIELDS
    )
    for total, expected in [
        (1_000, [90, 10, 300, 600, 0]),
        (5_000, [90, 10, 1_000, 3_900, 0]),
    ]:
        plan = plan_budgets(docs, make_recipe(total_tokens=total), col("size"))
        assert [row[-1] for row in collect_tuples(plan)] == expected


@pytest.mark.parametrize("total", [None, 20_001, 10**9])
def test_budgets_match_water_filling_reference(spark, total):
    rows, token_counts = random_rows(), Counter()
    for row in rows:
        token_counts[row[2:5]] += row[5]
    capacities = {
        leaf: int(2.5 * n) * (leaf[2] != "s3") for leaf, n in token_counts.items()
    }
    budget = min(total or token_counts.total(), sum(capacities.values()))
    docs = documents(spark, rows, EXTRA_FIELDS)
    plan = plan_budgets(
        docs, make_recipe(total_tokens=total, max_epochs=2.5), col("size")
    )
    budgets = {tuple(row[:3]): row.budget for row in plan.collect()}
    assert sum(budgets.values()) == budget
    expected = {
        leaf: float(n)
        for leaf, n in reference_budgets(Fraction(budget), capacities).items()
    }
    assert budgets == pytest.approx(expected, abs=2)


@pytest.mark.usefixtures("as_if_huge")
def test_each_leaf_samples_shortest_prefix_that_meets_its_budget(spark):
    docs = documents(spark, random_rows(), EXTRA_FIELDS)
    recipe = make_recipe(max_epochs=2.5, seed=5)
    epochs_df = docs.selectExpr("*", "explode(array(0L, 1L, 2L)) AS epoch")
    rows_by_leaf = defaultdict(list)
    for row in epochs_df.orderBy("epoch", expr("xxhash64(5, epoch, doc_id)")).collect():
        rows_by_leaf[row.kind, row.lang, row.source].append(row)
    expected = []
    for *leaf, _, _, remaining in plan_budgets(docs, recipe, col("size")).collect():
        for row in rows_by_leaf[tuple(leaf)]:
            if remaining > 0 and row.size:
                expected.append((row.doc_id, row.epoch))
            remaining -= row.size
    mixture_df = sample_mixture(docs, recipe, col("size"))
    assert mixture_df.columns == [*docs.columns, "epoch"]
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert collect_tuples(mixture_df.filter("size > 0"), "doc_id", "epoch") == sorted(
        expected
    )


def test_handles_duplicate_rows_and_invalid_sizes(spark):
    rows = [(1, "twice", "web", "en", "s1", 5)] * 2 + [
        (None, "no id", "web", "en", "s2", 10)
    ]
    rows += [
        (2, "null", "web", "de", "s1", None),
        (3, "negative", "web", "de", "s1", -4),
    ]
    docs = documents(spark, rows, EXTRA_FIELDS).withColumn("epoch", lit("other"))
    mixture_df = sample_mixture(
        docs, make_recipe(total_tokens=22, max_epochs=3), col("size")
    )
    duplicates = [("twice", 0), ("twice", 0), ("twice", 1), ("twice", 1)]
    assert collect_tuples(mixture_df, "text", "epoch") == [
        ("no id", 0),
        ("no id", 1),
        *duplicates,
    ]


def test_counts_all_tokens_in_edge_case_texts(spark, tmp_path):
    mixture_df = jobs.source_mixture(
        spark, write_corpus(tmp_path, documents=enumerate(EDGE_CASE_TEXTS))
    )
    expected = [len((text or "").encode().split()) for text in EDGE_CASE_TEXTS]
    assert collect_tuples(mixture_df, "doc_id", "n_tokens") == list(enumerate(expected))


def test_sample_corpus_mixture_matches_domain_weights(spark, corpus):
    token_counts = dict(
        collect_tuples(
            jobs.source_mixture(spark, corpus).groupBy("domain").sum("n_tokens")
        )
    )
    percentages = {
        domain: 100 * n / sum(token_counts.values())
        for domain, n in token_counts.items()
    }
    assert percentages == pytest.approx(jobs.DOMAIN_WEIGHTS, abs=2)
