"""Tests that mined URL rules match brute-force enumeration and listed rules take precedence."""

import random
from itertools import combinations

import pytest

from tests.llm.corpora import CLASHING_NAMES, write_corpus
from tests.support import collect_tuples
from wearwatch.llm import jobs
from wearwatch.llm.url_filter import ListedRule, classify_urls, mine_rules
from wearwatch.sources.tables import small_table

EXAMPLES_SCHEMA = "url string, unwanted boolean"


def generate_examples() -> list[tuple[str, frozenset[str], bool]]:
    """Generate URLs where ``free.*/bonus`` and ``spam.com`` are unwanted, with 5% label noise."""
    rng, examples = random.Random(3), []
    for _ in range(900):
        name = rng.choice(["free", "news", "shop", "spam", "wiki", "blog"])
        tld = rng.choice(["com", "org"])
        path = rng.choice(["bonus", "help", "docs", "team"])
        is_spam = (name, path) == ("free", "bonus") or (name, tld) == ("spam", "com")
        tokens = {f"site:{name}.{tld}", f"host:{name}", f"host:{tld}", f"path:{path}"}
        unwanted = rng.random() < (0.95 if is_spam else 0.05)
        examples.append((f"https://{name}.{tld}/{path}", frozenset(tokens), unwanted))
    return examples


@pytest.fixture
def rules(spark):
    rows = [(url, unwanted) for url, _, unwanted in generate_examples()] + [
        ("http://a/b", None)
    ]
    return mine_rules(
        small_table(spark, rows, EXAMPLES_SCHEMA), min_support=0.02, min_confidence=0.8
    )


def test_mined_rules_match_brute_force_enumeration(as_if_huge, rules):
    examples, candidates = generate_examples(), {}
    itemsets = {
        s
        for _, url_tokens, _ in examples
        for n in range(4)
        for s in combinations(url_tokens, n + 1)
    }
    for itemset in map(frozenset, itemsets):
        labels = [unwanted for _, tokens, unwanted in examples if itemset <= tokens]
        if sum(labels) >= 0.02 * len(examples) and sum(labels) >= 0.8 * len(labels):
            candidates[itemset] = (
                sum(labels) / len(examples),
                sum(labels) / len(labels),
            )
    expected = {
        s: v for s, v in candidates.items() if all(s - {t} not in candidates for t in s)
    }
    assert frozenset({"host:free", "path:bonus"}) in expected
    assert {
        frozenset(r.tokens): (r.support, r.confidence) for r in rules.collect()
    } == expected


def test_mined_rules_generalize_but_listed_rules_take_precedence(spark, rules):
    cases = [
        (None, "http://spam.com", "block"),
        (1, "http://www.FREE.example/x/Bonus?a=1", "block"),
        (1, "http://www.FREE.example/x/Bonus?a=1", "block"),
        (1, "http://free.example/help", "allow"),
        (2, "http://bonus.example/free", "allow"),
        (3, "http://spam.com/about/us", "allow"),
        (4, None, "allow"),
        (5, "spam.com/bonus", "allow"),
        (
            6,
            "http://free.example/" + "/".join(map(str, range(20_000))) + "/bonus",
            "block",
        ),
    ]
    pages = small_table(spark, [case[:2] for case in cases], "page_id long, url string")
    pages = pages.selectExpr("*", *(f"0 AS {name}" for name in CLASHING_NAMES))
    classified_df = classify_urls(
        pages, rules, [ListedRule("allow", "spam.com", "/about/")]
    )
    expected = [(page_id, verdict) for page_id, _, verdict in cases]
    assert sorted(
        collect_tuples(classified_df, "page_id", "verdict"), key=str
    ) == sorted(expected, key=str)


def test_frequent_long_url_avoids_combinatorial_explosion(spark):
    long_url = "http://spam.example/" + "/".join(f"part{i}" for i in range(60))
    rows = [(long_url, True)] * 40 + [
        ("http://good.example/", False),
        (None, True),
    ] * 40
    rules_df = mine_rules(small_table(spark, rows, EXAMPLES_SCHEMA))
    assert collect_tuples(
        rules_df.selectExpr("size(tokens)", "confidence").distinct()
    ) == [(1, 1.0)]
    assert rules_df.count() == 62


def test_long_url_with_mixed_labels_yields_rules_containing_its_last_token(spark):
    long_url = "http://mixed.example/" + "/".join(f"part{i}" for i in range(2_000))
    rows = [
        (f"{long_url}?win", True),
        (long_url, False),
        ("http://good.example/?win", False),
    ] * 20
    rules_df = mine_rules(small_table(spark, rows, EXAMPLES_SCHEMA))
    cooccurring_tokens = {
        "site:mixed.example",
        "host:mixed",
        *(f"path:part{i}" for i in range(2_000)),
    }
    expected = sorted(sorted([token, "query:win"]) for token in cooccurring_tokens)
    assert sorted(rule.tokens for rule in rules_df.collect()) == expected


def test_longest_matching_listed_rule_takes_precedence(spark, tmp_path):
    cases = {
        "http://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "x://net/#://org/fr/": ("net", "/", "net/", "block"),
        "http://magnet/": ("magnet", "/", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "https://É.example.com/de/\n1": (
            "É.example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        "https://a.org/fr/": ("a.org", "/fr/", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = jobs.url_verdicts(
        spark, write_corpus(tmp_path, pages=enumerate(cases))
    )
    actual = collect_tuples(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == list(cases.values())


def test_job_learns_from_labels_and_spam_word_cooccurrence(spark, tmp_path):
    hosts = ["lucky-casino.com", "rants.com", "casinos-in-history.com"] * 12 + [
        "lucky.org"
    ]
    pages = [(i, f"http://{host}/") for i, host in enumerate(hosts)]
    labels = [(i, 1, int(i % 3 == 1)) for i in range(36) if i % 3]
    classified_df = jobs.url_verdicts(
        spark, write_corpus(tmp_path, pages=pages, labels=labels)
    )
    allowed_hosts = classified_df.filter("verdict = 'allow'").select("host").distinct()
    assert collect_tuples(allowed_hosts) == [("casinos-in-history.com",)]
