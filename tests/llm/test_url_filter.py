"""Test URL rules against hand-computed cases and mined rules against brute force. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from signalyard.llm import queries
from signalyard.llm.url_filter import RuleMiningSettings, classify_urls, mine_rules
from tests.llm.corpus import PAGES_SCHEMA, table, write_data_dir
from tests.support import collect_rows, collect_sorted_values


def generate_labelled_urls(seed: int, count: int) -> dict[str, bool]:
    """Map random URLs to a blocked flag, set for the casino host and for paths with both "free" and "pills"."""
    rng, urls = random.Random(seed), {}
    for index in range(count):
        host = rng.choice(["news", "shop", "wiki", "casino"])
        first, second = rng.sample(["free", "pills", "a", "b"], 2)
        is_blocked = host == "casino" or {first, second} == {"free", "pills"}
        urls[f"https://{host}.example.net/{first}/{second}/{index}"] = is_blocked
    return urls


def test_mined_rules_match_brute_force_and_generalize_to_unseen_urls(spark):
    urls = generate_labelled_urls(14, 400)
    match_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in urls.items():
        host, path = url.removeprefix("https://").split("/", 1)
        tokens = sorted(
            [f"host:{word}" for word in host.split(".")]
            + [f"path:{word}" for word in path.split("/")]
        )
        subsets = [
            subset for size in range(1, 7) for subset in combinations(tokens, size)
        ]
        match_counts.update(subsets)
        blocked_counts.update(subsets * is_blocked)
    candidates = [
        rule
        for rule, support in blocked_counts.items()
        if support >= 10 and support >= 0.9 * match_counts[rule]
    ]
    expected = sorted(
        rule
        for rule in candidates
        if not any(set(other) < set(rule) for other in candidates)
    )

    long_url = "https://example.net/" + "/".join(f"w{index}" for index in range(60))
    edge_cases = [
        {"url": None, "blocked": True},
        {"url": "x", "blocked": None},
        *[{"url": long_url, "blocked": True}] * 200,
    ]
    examples = [
        {"url": url, "blocked": is_blocked} for url, is_blocked in urls.items()
    ] + edge_cases
    rules_df = mine_rules(table(spark, examples, "url string, blocked boolean"))
    assert collect_sorted_values(rules_df, "tokens", "support") == [
        (list(rule), blocked_counts[rule]) for rule in expected
    ]
    assert expected == [("host:casino",), ("path:free", "path:pills")]

    unseen_urls = generate_labelled_urls(15, 200)
    pages = [{"page_id": None, "url": url} for url in unseen_urls] * 2
    classified_rows = collect_rows(
        classify_urls(table(spark, pages, PAGES_SCHEMA), [], rules_df)
    )
    verdicts = [
        (f"https://{row['host']}{row['path']}", row["verdict"] == "block")
        for row in classified_rows
    ]
    assert sorted(verdicts) == sorted([*unseen_urls.items()] * 2)


def test_mines_pair_of_individually_benign_tokens_from_long_url_template(spark):
    url_template = "https://www.shop.example.net/en/catalog/item/{}/{}?utm_source=feed"
    items = ["free-pills", "free-shoes", "free-pills", "red-pills"] * 25
    urls = {
        url_template.format(item, index): item == "free-pills"
        for index, item in enumerate(items)
    }
    urls |= {
        f"https://other.org/{word}/{index}": False
        for word in ("free", "pills")
        for index in range(150)
    }
    examples = [{"url": url, "blocked": is_blocked} for url, is_blocked in urls.items()]
    rules_df = mine_rules(table(spark, examples, "url string, blocked boolean"))
    assert collect_sorted_values(rules_df, "tokens", "support", "confidence") == [
        (["path:free", "path:pills"], 50, 1.0)
    ]


@pytest.mark.parametrize(
    "mining", [RuleMiningSettings(), RuleMiningSettings(max_mined_tokens=0)]
)
def test_mined_rules_match_brute_force_with_many_frequent_tokens(spark, mining):
    rng = random.Random(17)
    examples = []
    match_counts = Counter()
    blocked_counts = Counter()
    for index in range(400):
        words = {
            word
            for word in "abcdefghijkl"
            if rng.random() < (0.85 if index % 2 else 0.5)
        }
        words |= ({"twin"} if "a" in words else set()) | (
            {"casino"} if index % 20 == 0 else set()
        )
        is_blocked = (
            "casino" in words
            or set("abc") <= words
            or set("defg") <= words
            or rng.random() < 0.05
        )
        examples.append(
            {
                "url": f"https://h{index}/{'/'.join(sorted(words))}",
                "blocked": is_blocked,
            }
        )
        tokens = sorted(f"path:{word}" for word in words)
        subsets = [
            subset
            for size in range(1, len(tokens) + 1)
            for subset in combinations(tokens, size)
        ]
        match_counts.update(subsets)
        blocked_counts.update(subsets * is_blocked)
    minimal_rules = []
    for rule in sorted(blocked_counts, key=len):
        if (
            blocked_counts[rule] >= 10
            and blocked_counts[rule] / match_counts[rule] >= 0.9
            and not any(map(set(rule).issuperset, minimal_rules))
        ):
            minimal_rules.append(rule)
    expected = sorted(
        (list(rule), blocked_counts[rule], blocked_counts[rule] / match_counts[rule])
        for rule in minimal_rules
    )

    mined_rules = mine_rules(
        table(spark, examples, "url string, blocked boolean"), mining
    ).collect()
    assert (
        sorted((rule.tokens, rule.support, rule.confidence) for rule in mined_rules)
        == expected
    )
    assert all(
        match_counts[(rule.key_token,)]
        == min(match_counts[(token,)] for token in rule.tokens)
        for rule in mined_rules
    )
    assert (
        all(rule.key_token in rule.tokens for rule in mined_rules)
        and max(map(len, minimal_rules)) >= 4
    )


def test_longest_manual_rule_takes_precedence_with_fallback_to_mined_rules(
    spark, tmp_path
):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://Example.ORG": ("example.org", "", None, "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://a.example.org/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org/en/1\n#/": (
            "example.org",
            "/en/1\n",
            "example.org/en/1",
            "block",
        ),
        "http://É.example.com:80/de/": ("É.example.com:80", "/de/", None, "allow"),
        "://example.com/de/http://example.org/": (
            "example.com",
            "/de/http://example.org/",
            "com/de/",
            "block",
        ),
        "http://casino.example.com/fr/": (
            "casino.example.com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        "http://casino.example.com/"
        + "x" * 100_000: ("casino.example.com", "/" + "x" * 100_000, None, "block"),
    }
    labelled_urls = generate_labelled_urls(16, 200)
    pages = [
        {"page_id": index, "url": url}
        for index, url in enumerate([*cases, *labelled_urls])
    ]
    labels = [
        {"doc_id": index, "quality": 1, "toxic": int(is_blocked)}
        for index, is_blocked in enumerate(labelled_urls.values())
    ]
    classified_rows = collect_rows(
        queries.url_verdicts(
            spark, write_data_dir(tmp_path, pages=pages, labels=labels)
        )
    )
    classified_rows.sort(key=lambda row: row["page_id"])
    actual = [
        (row["host"], row["path"], row["rule"], row["verdict"])
        for row in classified_rows
    ]
    assert actual[: len(cases)] == list(cases.values())
    assert [verdict == "block" for *_, verdict in actual[len(cases) :]] == list(
        labelled_urls.values()
    )
