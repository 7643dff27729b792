"""Allow or block URLs using manual rules first, then association rules mined from labelled examples.

FP-growth finds frequent itemsets of URL tokens among the blocked examples. Itemsets that predict blocking
with enough confidence become rules, which are matched against all URLs through an inverted index.
URLs with too many tokens to enumerate every itemset use a level-wise search that gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.llm.columns import ascii_lower, find_all
from signalyard.llm.staging import broadcast_if_within, materialize_with_cleanup
from signalyard.operators.skew import null_safe_join
from signalyard.sources.scratch import materialize

MINED_RULES_SCHEMA = (
    "tokens array<string>, key_token string, support bigint, confidence double"
)

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on a lowercase `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class RuleMiningSettings:
    """Thresholds for rule mining. A rule must match at least a `min_support` fraction of the blocked examples,
    and no fewer than `min_examples` of them. Its precision over all matched examples must reach `min_confidence`.

    A URL with n tokens has 2 ** n itemsets, so FP-growth only processes blocked examples with up to
    `max_mined_tokens` candidate tokens. Longer ones use a level-wise search. This limit does not affect results.
    """

    min_support: float = 0.005
    min_examples: int = 10
    min_confidence: float = 0.9
    max_mined_tokens: int = 10


def url_host(url: Column) -> Column:
    """Extract the text from the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Empty if there is no `://`."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct lowercase words, each prefixed with its URL component, such as `host:casino`."""

    def prefix_tokens(part: str, group_index: int) -> Column:
        words = find_all(F.lower(_extract_url_part(url, group_index)), r"[\p{L}\p{N}]+")
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_distinct(
        F.concat(
            prefix_tokens("host", 1),
            prefix_tokens("path", 2),
            prefix_tokens("query", 3),
        )
    )


def find_longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return `rule, verdict` for the longest matching rule, or null. Block rules win ties."""
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.name), rule.verdict == "block"),
            reverse=True,
        )
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<rule string, verdict string>"))


def mine_rules(
    examples: DataFrame, settings: RuleMiningSettings = RuleMiningSettings()
) -> DataFrame:
    """Mine block rules (`tokens, key_token, support, confidence`) from labelled `url, blocked` rows.

    Rows with a null in either column are skipped. URLs are deduplicated and count as blocked by strict majority.
    A rule is pruned if a more general rule also qualifies. The result is empty if there are too few blocked examples.
    """
    spark = examples.sparkSession

    def build_rules() -> DataFrame:
        labels_by_url = examples.select("url", "blocked").dropna().groupBy("url")
        labelled = materialize(
            labels_by_url.agg(
                (2 * F.count_if("blocked") > F.count("*")).alias("blocked")
            )
        )
        n_blocked = labelled.filter("blocked").count()
        min_count = max(settings.min_examples, settings.min_support * n_blocked, 1)
        if n_blocked < min_count:
            return spark.createDataFrame([], MINED_RULES_SCHEMA)
        count_columns = F.col("blocked").cast("int").alias("support"), F.lit(1).alias(
            "examples"
        )
        occurrences = labelled.select(
            "url", *count_columns, F.explode(url_tokens(F.col("url"))).alias("token")
        )
        frequent_tokens = materialize(_find_frequent_tokens(occurrences, min_count))
        singletons = frequent_tokens.withColumns(
            {"tokens": F.array("token"), "key_token": F.col("token")}
        )
        is_confident = _confidence() >= settings.min_confidence
        # Exclude tokens that qualify as rules on their own, since any longer rule containing them is redundant.
        candidate_tokens = singletons.filter(~is_confident)
        baskets = materialize(
            _build_baskets(occurrences.join(candidate_tokens, "token", "left_semi"))
        )
        basket_counts = _aggregate_duplicate_baskets(baskets)
        is_blocked = F.col("support") > 0
        is_long = F.size("url_tokens") > settings.max_mined_tokens
        itemsets = materialize(
            _find_frequent_itemsets(
                baskets.filter(is_blocked & ~is_long), frequent_tokens, min_count
            )
        )
        scored = [
            singletons,
            match_rules(basket_counts, itemsets)
            .groupBy("tokens")
            .agg(*_support_aggregates()),
        ]
        if not baskets.filter(is_blocked & is_long).isEmpty():
            scored += _search_itemsets_by_level(
                basket_counts.withColumn("wanted", is_blocked & is_long),
                candidate_tokens,
                min_count,
                is_confident,
            )
        rules = reduce(
            DataFrame.union,
            (
                df.filter(is_confident).select("tokens", "support", "examples")
                for df in scored
            ),
        )
        return _expand_equivalent_tokens(
            _drop_redundant_rules(materialize(_with_key_token(rules, frequent_tokens))),
            frequent_tokens,
        )

    return materialize_with_cleanup(spark, build_rules)


def match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose `tokens` are a subset of the row's `url_tokens`.

    Each rule is indexed only by its rarest token, so common tokens produce few join candidates.
    """
    size_bytes = rules.agg(
        F.sum(
            2 * F.octet_length(F.concat_ws(" ", "tokens")) + 16 * F.size("tokens") + 64
        )
    ).first()[0]
    exploded = df.withColumn("key_token", F.explode_outer("url_tokens"))
    candidates = exploded.join(broadcast_if_within(rules, size_bytes or 0), "key_token")
    return candidates.filter(F.size(F.array_except("tokens", "url_tokens")) == 0)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], mined_rules: DataFrame
) -> DataFrame:
    """Return `page_id, host, path, rule, verdict, mined_rule, confidence` for each `page_id, url` row.

    The longest matching manual rule takes precedence. If none matches, a URL is blocked when a mined rule matches
    and allowed otherwise. `mined_rule` is the highest-confidence match in either case. A URL that is null or has
    no `://` gets an empty host and path and is allowed. Null IDs and duplicate rows are preserved.
    """
    url = F.col("url")
    urls = pages.select("page_id", url.cast("string"))
    best_match = F.max(
        F.struct("confidence", F.concat_ws(" & ", "tokens").alias("mined_rule"))
    ).alias("best")
    matched = (
        match_rules(urls.select(url, url_tokens(url).alias("url_tokens")), mined_rules)
        .groupBy("url")
        .agg(best_match)
    )
    parsed = null_safe_join(urls, matched, ["url"]).withColumns(
        {"host": url_host(url), "path": url_path(url)}
    )
    with_manual_rule = parsed.withColumn(
        "fitting", find_longest_matching_rule(F.col("host"), F.col("path"), rules)
    )
    verdict = F.coalesce(
        "fitting.verdict", F.when(F.col("best").isNull(), "allow").otherwise("block")
    )
    return with_manual_rule.select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        verdict.alias("verdict"),
        "best.mined_rule",
        "best.confidence",
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _support_aggregates() -> list[Column]:
    """Return sum expressions for the per-row counts `support` (blocked examples) and `examples` (all examples)."""
    return [F.sum(name).alias(name) for name in ("support", "examples")]


def _confidence() -> Column:
    return F.col("support") / F.col("examples")


def _find_frequent_tokens(occurrences: DataFrame, min_count: float) -> DataFrame:
    """Return `token, twins, support, examples`, where `token` represents all `twins` found in exactly the same URLs."""
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "url")) for seed in range(2))
    ).alias("fingerprint")
    tokens = (
        occurrences.groupBy("token")
        .agg(*_support_aggregates(), fingerprint)
        .filter(F.col("support") >= min_count)
    )
    token_groups = tokens.groupBy("support", "examples", "fingerprint")
    return token_groups.agg(
        F.min("token").alias("token"), F.collect_list("token").alias("twins")
    ).drop("fingerprint")


def _build_baskets(occurrences: DataFrame) -> DataFrame:
    """Return one `support, examples, url_tokens` basket per example."""
    tokens = F.sort_array(F.collect_list("token")).alias("url_tokens")
    return occurrences.groupBy("url", "support", "examples").agg(tokens).drop("url")


def _aggregate_duplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Merge duplicate baskets. Repartition even small results, as each basket is checked against many candidates."""
    basket_counts = baskets.groupBy("url_tokens").agg(*_support_aggregates())
    return basket_counts.repartition(
        int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def _find_frequent_itemsets(
    baskets: DataFrame, frequent_tokens: DataFrame, min_count: float
) -> DataFrame:
    """Return `tokens, key_token` for multi-token itemsets that occur in at least `min_count` baskets."""
    # Subtract 0.5 so that rounding the support fraction cannot raise the effective count threshold.
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    itemsets = (
        FPGrowth(itemsCol="url_tokens", minSupport=min_support)
        .fit(baskets)
        .freqItemsets
    )
    multi_token_itemsets = itemsets.filter(
        (F.col("freq") >= min_count) & (F.size("items") > 1)
    )
    return _with_key_token(
        multi_token_itemsets.select(F.sort_array("items").alias("tokens")),
        frequent_tokens,
    )


def _search_itemsets_by_level(
    baskets: DataFrame, singletons: DataFrame, min_count: float, is_confident: Column
) -> list[DataFrame]:
    """Return itemset counts for each size, including every minimal rule that matches a `wanted` basket.

    An itemset is not extended once it meets the confidence threshold, or if none of its baskets meets it alone,
    since a rule's confidence is a weighted mean over its baskets. It is pruned if one of its tokens excludes no
    additional allowed examples, because any qualifying superset would also qualify without that token.
    """
    tokens = F.col("tokens")
    n_allowed = F.col("examples") - F.col("support")
    next_token = F.explode(
        F.filter("url_tokens", lambda token: token > F.element_at(tokens, -1))
    )
    parents = F.explode(
        F.transform(tokens, lambda token: F.array_remove(tokens, token))
    )
    pruning_flags = F.bool_or("wanted").alias("wanted"), F.bool_or(is_confident).alias(
        "hopeful"
    )
    levels, frontier = [], singletons
    while not frontier.isEmpty():
        matched = match_rules(
            baskets, frontier.select("tokens", "key_token")
        ).withColumn("token", next_token)
        candidates = matched.groupBy(
            F.array_append(tokens, F.col("token")).alias("tokens")
        ).agg(*pruning_flags, *_support_aggregates())
        frequent = candidates.filter(F.col("wanted") & (F.col("support") >= min_count))
        parent_counts = frontier.select(
            tokens.alias("parent"), n_allowed.alias("parent_allowed")
        )
        narrower = (
            frequent.withColumn("parent", parents)
            .join(parent_counts, "parent")
            .filter(n_allowed < F.col("parent_allowed"))
        )
        retained = (
            narrower.groupBy(*frequent.columns)
            .count()
            .filter(F.col("count") == F.size(tokens))
        )
        levels.append(materialize(_with_key_token(retained, singletons)))
        frontier = levels[-1].filter(F.col("hopeful") & ~is_confident)
    return levels


def _with_key_token(itemsets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Deduplicate the itemsets and add the rarest of each one's `tokens` as `key_token`."""
    exploded = itemsets.withColumn("token", F.explode("tokens"))
    with_counts = exploded.join(
        frequent_tokens.select("token", F.col("examples").alias("uses")), "token"
    )
    return with_counts.groupBy(*itemsets.columns).agg(
        F.min(F.struct("uses", "token"))["token"].alias("key_token")
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    subset_matches = match_rules(
        rules.select(F.col("tokens").alias("url_tokens")), rules
    )
    redundant = subset_matches.filter(F.size("tokens") < F.size("url_tokens")).select(
        F.col("url_tokens").alias("tokens")
    )
    return rules.join(redundant.distinct(), "tokens", "left_anti")


def _expand_equivalent_tokens(
    rules: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Expand each rule into the Cartesian product of its tokens' equivalents (`twins`)."""

    def extend_combinations(acc: Column, equivalents: Column) -> Column:
        return F.flatten(
            F.transform(
                acc,
                lambda prefix: F.transform(
                    equivalents, lambda t: F.array_append(prefix, t)
                ),
            )
        )

    exploded = rules.withColumn("token", F.explode("tokens")).join(
        frequent_tokens.select("token", "twins"), "token"
    )
    groups_key_first = F.sort_array(
        F.collect_list(F.struct(F.col("token") != F.col("key_token"), "twins"))
    )["twins"]
    grouped = exploded.groupBy("tokens", "support", "examples").agg(
        groups_key_first.alias("twins")
    )
    combinations = F.aggregate(
        "twins", F.array(F.array()).cast("array<array<string>>"), extend_combinations
    )
    return grouped.withColumn("chosen", F.explode(combinations)).select(
        *(
            F.sort_array("chosen").alias("tokens"),
            F.col("chosen")[0].alias("key_token"),
        ),
        *("support", _confidence().alias("confidence")),
    )
