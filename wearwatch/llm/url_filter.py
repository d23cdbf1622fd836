"""Allow or block URLs using manual rules and association rules mined from labelled examples.

Each URL is represented as a set of tokens such as ``host:casino`` and ``path:bonus``. FP-growth
finds the token sets associated with unwanted pages, and an inverted index matches them against
URLs. Everything runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    expr,
    lit,
    split,
    struct,
    when,
)

from wearwatch.llm.association_rules import RuleMiner
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.joins import lookup
from wearwatch.sources.scratch import staged

_MAX_TOKEN_CHARS = 64
_HOST = "coalesce(regexp_extract(url, '://([^/?#]*)'), '')"
_URL_PARTS = {
    "host": f"translate({_HOST}, '{ascii_uppercase}', '{ascii_lowercase}')",
    "path": "coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)'), '')",
    "query": "coalesce(regexp_extract(url, '://[^?#]*[?]?([^#]*)'), '')",
}


@dataclass(frozen=True)
class ListedRule:
    """Manual rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def host_contains_word(words: Sequence[str]) -> Column:
    """Check whether the host of ``url`` contains any of the lowercase ``words`` as a whole word."""
    return arrays_overlap(split(expr(_URL_PARTS["host"]), "[.-]"), lit(list(words)))


def mine_rules(
    examples_df: DataFrame,
    min_support: float = 0.0005,
    min_count: int = 10,
    min_confidence: float = 0.8,
    narrow_tokens: int = 12,
) -> DataFrame:
    """Mine association rules that predict unwanted URLs from their tokens.

    ``examples_df`` has ``url`` and a boolean ``unwanted`` label. Rows with null labels are dropped
    and duplicates are kept. The unwanted examples matching a rule must number at least
    ``min_count``, and make up at least ``min_support`` of all examples and ``min_confidence`` of
    the rule's matches. Supersets of other rules are pruned. Empty input produces no rules.

    Every token of every URL is used. ``narrow_tokens`` only controls how the work is split; see
    ``RuleMiner``.

    Returns each rule's ``tokens``, ``rarest`` token, ``support`` and ``confidence``.
    """
    labelled_df = examples_df.select("url", "unwanted").filter("unwanted IS NOT NULL")
    labelled_df = staged(with_columns(labelled_df, id="monotonically_increasing_id()"))
    n_examples = labelled_df.count()
    min_support_count = max(ceil(min_support * n_examples), min_count, 1)

    tokens_df = _with_tokens(labelled_df).selectExpr(
        "id", "unwanted AS marked", "explode(url_tokens) AS token"
    )
    rules_df = RuleMiner(min_support_count, min_confidence, narrow_tokens).mine(
        tokens_df
    )
    metric_exprs = (
        f"n_marked / {max(n_examples, 1)} AS support",
        "n_marked / n AS confidence",
    )
    return staged(rules_df.selectExpr("tokens", "rarest", *metric_exprs))


def classify_urls(
    df: DataFrame, rules_df: DataFrame, manual_rules: Sequence[ListedRule] = ()
) -> DataFrame:
    """Classify each row of ``df`` (``page_id``, ``url``) as ``allow`` or ``block``.

    The longest match in ``manual_rules`` takes precedence, with ties broken by list order. If none
    matches, the URL is blocked when it contains all tokens of a mined rule in ``rules_df``. A URL
    that is null or lacks ``://`` gets an empty host and path, and is allowed. Other columns are
    ignored.

    Returns ``page_id``, ``host``, ``path``, the matching manual ``rule``, ``verdict``, and the
    highest-confidence matching ``mined_rule`` with its ``confidence``.
    """
    rule_expr = (
        "struct(rule.confidence AS confidence, array_join(rule.tokens, ' & ') AS rule)"
    )
    matched_df = _with_matching_rules(df.selectExpr("page_id AS id", "url"), rules_df)
    scored_df = with_columns(
        matched_df, mined=f"array_max(transform(fitting, rule -> {rule_expr}))"
    )
    return scored_df.withColumn("listed", _longest_match(manual_rules)).selectExpr(
        "id AS page_id",
        "host",
        "path",
        "listed.rule",
        "coalesce(listed.verdict, IF(mined IS NULL, 'allow', 'block')) AS verdict",
        "mined.rule AS mined_rule",
        "mined.confidence",
    )


def _with_tokens(urls_df: DataFrame) -> DataFrame:
    """Add ``url_tokens``. Long tokens are hashed to bound the size of a rule."""
    word_exprs = [
        f"transform(regexp_extract_all(lower({part}), r'[\\p{{L}}\\p{{N}}]+', 0), "
        f"word -> '{part}:' || word)"
        for part in _URL_PARTS
    ]
    tokens = f"concat(array_remove(array('site:' || host), 'site:'), {', '.join(word_exprs)})"
    shortened = f"transform({tokens}, token -> IF(length(token) > {_MAX_TOKEN_CHARS}, sha1(token), token))"
    return with_columns(
        with_columns(urls_df, **_URL_PARTS), url_tokens=f"array_distinct({shortened})"
    )


def _with_matching_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Add a ``fitting`` column of matching rules to ``urls_df`` (``id``, ``url``).

    Rules are indexed by their rarest token only. Each URL token probes the index carrying just a
    compact row key, and the resulting candidates are checked against the URL's full token set.
    """
    keyed_df = with_columns(urls_df, url_key="xxhash64(id, url)")
    probes_df = _with_tokens(keyed_df).selectExpr(
        "url_key", "explode(url_tokens) AS rarest"
    )
    joined_df = lookup(probes_df, rules_df, ["rarest"], "inner", spread_by="url_key")
    rule_expr = f"struct({', '.join(rules_df.columns)})"
    candidates_df = aggregate(
        joined_df, ["url_key"], candidates=f"collect_set({rule_expr})"
    )
    return with_columns(
        _with_tokens(keyed_df.join(candidates_df.hint("merge"), "url_key", "left")),
        fitting="filter(candidates, rule -> size(array_except(rule.tokens, url_tokens)) = 0)",
    )


def _longest_match(manual_rules: Sequence[ListedRule]) -> Column:
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host.lower()}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(manual_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
