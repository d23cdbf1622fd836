"""Mine the minimal token itemsets that imply a label, with exact support and confidence.

FP-growth enumerates every frequent itemset, and a frequent basket of n tokens has 2^n of them. It
therefore runs only on *narrow* baskets, which gives exact results for itemsets that occur in no
*wide* basket. The rest are mined level-wise, one token at a time, and pruned as soon as they can no
longer become a minimal rule.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.joins import lookup
from wearwatch.session import shuffle_partitions
from wearwatch.sources.scratch import staged

_LABEL_TOKEN = "<marked>"
_COUNT_AGGREGATES = {"n": "count(*)", "n_marked": "count_if(marked)"}


@dataclass(frozen=True)
class RuleMiner:
    """Miner of association rules that predict ``marked``.

    A rule must match at least ``least_count`` marked baskets, with a confidence of at least
    ``min_confidence``. Baskets with more than ``narrow_tokens`` frequent tokens are treated as
    wide; this threshold does not affect the result.
    """

    least_count: int
    min_confidence: float
    narrow_tokens: int

    def mine(self, occurrences: DataFrame) -> DataFrame:
        """Mine all minimal rules from distinct rows of ``id``, ``marked`` and ``token``.

        A rule is minimal if it contains no other rule. Returns each rule's sorted ``tokens``, the
        ``rarest`` of them, and its matching basket counts: ``n`` in total and ``n_marked``.
        """
        token_counts = aggregate(occurrences, ["token"], **_COUNT_AGGREGATES)
        frequent_tokens = staged(token_counts.filter(f"n_marked >= {self.least_count}"))
        baskets = staged(
            aggregate(
                lookup(
                    occurrences, frequent_tokens, ["token"], "left_semi", spread_by="id"
                ),
                ["id", "marked"],
                items="sort_array(collect_list(token))",
                is_wide=f"count(*) > {self.narrow_tokens}",
            )
        )
        rules = staged(self._by_fp_growth(baskets.filter("NOT is_wide")))
        wide_baskets = baskets.filter("is_wide").select("items")
        if not wide_baskets.isEmpty():
            undercounted = _find_contained_rules(
                _with_rarest_token(rules, frequent_tokens), wide_baskets.distinct()
            )
            exact_rules = _exclude_rules(rules, undercounted)
            rules = staged(
                reduce(DataFrame.unionByName, self._grown(baskets), exact_rules)
            )

        # Most redundant rules extend another by one token. Prune those first, as it is cheaper.
        candidates = _with_rarest_token(
            _exclude_rules(rules, _find_immediate_supersets(rules)), frequent_tokens
        )
        supersets = _find_contained_rules(
            candidates, candidates.selectExpr("tokens AS items")
        ).filter("items != tokens")
        return _exclude_rules(candidates, supersets.selectExpr("items AS tokens"))

    def _by_fp_growth(self, baskets: DataFrame) -> DataFrame:
        """Mine rules with FP-growth, measuring support and confidence on these baskets only."""
        if (n_baskets := baskets.count()) < self.least_count:
            return baskets.limit(0).selectExpr(
                "items AS tokens", "0L AS n", "0L AS n_marked"
            )
        labelled = baskets.selectExpr(
            f"IF(marked, array_append(items, '{_LABEL_TOKEN}'), items) items"
        )
        fp_growth = FPGrowth(
            minSupport=(self.least_count - 0.5) / n_baskets,
            minConfidence=self.min_confidence,
            numPartitions=shuffle_partitions(baskets.sparkSession),
        )
        label_rules = fp_growth.fit(labelled).associationRules.filter(
            f"consequent[0] = '{_LABEL_TOKEN}'"
        )
        return label_rules.selectExpr(
            "array_sort(antecedent) AS tokens",
            f"BIGINT(round(support * {n_baskets} / confidence)) AS n",
            f"BIGINT(round(support * {n_baskets})) AS n_marked",
        )

    def _grown(self, baskets: DataFrame) -> Iterator[DataFrame]:
        """Yield rules that occur in wide baskets level by level, including all minimal ones.

        A *branch* is an itemset within one distinct basket, with the ``items`` that may extend it.
        It stops growing when it reaches the minimum confidence, falls below the minimum support,
        or matches the same baskets as it did without its last token.
        """
        is_confident = f"n_marked / n >= {self.min_confidence}D"
        distinct_baskets = aggregate(
            baskets, ["items", "is_wide"], id="min(id)", **_COUNT_AGGREGATES
        )
        branches = staged(
            with_columns(
                distinct_baskets,
                tokens="CAST(array() AS ARRAY<STRING>)",
                n_fitted="BIGINT(NULL)",
            )
        )
        while not branches.isEmpty():
            extensions = branches.selectExpr(
                "* EXCEPT (items)", "explode(items) AS token"
            )
            extension_counts = aggregate(
                extensions,
                ["tokens", "n_fitted", "token"],
                n="sum(n)",
                n_marked="sum(n_marked)",
                is_wide="bool_or(is_wide)",
                ids_hash="bit_xor(xxhash64(id))",
            )
            is_candidate = (
                f"is_wide AND n_marked >= {self.least_count} AND NOT n <=> n_fitted"
            )
            candidates = staged(extension_counts.filter(is_candidate))
            yield candidates.filter(is_confident).selectExpr(
                "array_sort(array_append(tokens, token)) AS tokens", "n", "n_marked"
            )
            branches = staged(
                _extend_branches(extensions, candidates.filter(f"NOT {is_confident}"))
            )


def _extend_branches(extensions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Build the next level of branches from the ``extensions`` that appear in ``candidates``.

    Each new branch can be extended by its parent's more frequent extensions. Tokens that match
    exactly the same baskets form an equivalence class and are never combined with each other.
    """
    candidates = candidates.selectExpr("tokens", "token", "n AS n_fitted", "ids_hash")
    matched = lookup(
        extensions.drop("n_fitted"),
        candidates,
        ["tokens", "token"],
        "inner",
        spread_by="id",
    )
    basket_cols = ["id", "is_wide", "n", "n_marked"]
    classes = aggregate(
        matched,
        [*basket_cols, "tokens", "n_fitted", "ids_hash"],
        alike="collect_list(token)",
    )
    sorted_classes_expr = "sort_array(collect_list(struct(n_fitted, ids_hash, alike)))"
    parents = aggregate(classes, [*basket_cols, "tokens"], classes=sorted_classes_expr)
    remaining_items_expr = "flatten(slice(classes.alike, i + 2, size(classes)))"
    children_expr = f"transform(classes, (own, i) -> struct(own.n_fitted, own.alike, {remaining_items_expr}))"
    children = parents.selectExpr(
        *basket_cols, "tokens", f"inline({children_expr}) AS (n_fitted, alike, items)"
    )
    return with_columns(
        children.filter("size(items) > 0"), token="explode(alike)"
    ).selectExpr(
        *basket_cols, "array_append(tokens, token) AS tokens", "n_fitted", "items"
    )


def _with_rarest_token(rules: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Add the ``rarest`` token of each rule."""
    rule_tokens = with_columns(rules, token="explode(tokens)")
    token_counts = frequent_tokens.selectExpr("token", "n AS n_uses")
    joined = lookup(rule_tokens, token_counts, ["token"], "inner", spread_by="tokens")
    return staged(
        aggregate(joined, rules.columns, rarest="min(struct(n_uses, token)).token")
    )


def _find_contained_rules(indexed_rules: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Pair each itemset's ``items`` with the ``tokens`` of every rule that is a subset of it."""
    probes = with_columns(itemsets, rarest="explode(items)")
    candidates = lookup(probes, indexed_rules, ["rarest"], "inner", spread_by="items")
    return candidates.filter("forall(tokens, t -> array_contains(items, t))").select(
        "items", "tokens"
    )


def _find_immediate_supersets(rules: DataFrame) -> DataFrame:
    subsets = with_columns(
        rules, fewer="explode(transform(tokens, t -> array_remove(tokens, t)))"
    )
    return subsets.join(
        rules.selectExpr("tokens AS fewer").hint("merge"), "fewer", "left_semi"
    )


def _exclude_rules(rules: DataFrame, excluded: DataFrame) -> DataFrame:
    return rules.join(
        excluded.select("tokens").distinct().hint("merge"), "tokens", "left_anti"
    )
