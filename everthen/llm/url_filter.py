"""URL classification using hand-written site rules and association rules mined from labelled URLs.

FP-growth finds itemsets of URL tokens that frequently occur with a label. Those with enough support and confidence
become rules, and a URL is classified by its highest-confidence matching rule, as in Liu, Hsu and Ma, "Integrating
classification and association rule mining" (1998). The minimum support bounds the number of rules, so their
inverted index is sent to the executors and the pages are never shuffled.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from everthen.session import scratch

ALLOW, BLOCK = "allow", "block"

_ROWS_PER_BATCH = 10_000


class SiteRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


class TokenRule(NamedTuple):
    """An association rule that assigns `verdict` to URLs containing all of `tokens`.

    `support` is the number of matching labelled URLs with that verdict, and `confidence` is their fraction of all
    matching labelled URLs.
    """

    tokens: tuple[str, ...]
    verdict: str
    support: int
    confidence: float


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds and size limits for association rule mining.

    Attributes:
        min_support: the minimum fraction of all labelled URLs that have a rule's tokens and verdict.
        min_count: the minimum number of such URLs, which matters when there are few labels.
        min_confidence: the minimum fraction of labelled URLs matching the tokens that also have the verdict.
        rule_tokens: the maximum number of tokens in a rule.
        basket_tokens: the maximum basket size for FP-growth, which enumerates every subset of a frequent basket.
            URLs with more frequent tokens than this are mined level-wise instead. The value does not affect the rules.
    """

    min_support: float = 0.002
    min_count: int = 10
    min_confidence: float = 0.8
    rule_tokens: int = 3
    basket_tokens: int = 12


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?`, `#` or the end. Empty without `://`."""
    return translate(
        _extract_url_part(url, r"://([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to `?`, `#` or the end."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def url_tokens(url: Column | str) -> Column:
    """Split the host, path and query into distinct lowercase tokens like `host:word`, normalizing numbers to 0."""

    def tokenize(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(
            regexp_replace(lower(part), r"\d+", "0"), lit(r"\p{L}+|0"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    query = _extract_url_part(url, r"://[^?#]*+([^#]*)")
    return array_distinct(
        concat(
            tokenize("host", url_host(url)),
            tokenize("path", url_path(url)),
            tokenize("query", query),
        )
    )


def mine_rules(
    examples: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> list[TokenRule]:
    """Mine rules from labelled URLs, highest confidence first, pruning those subsumed by a more general rule.

    Rows with a null label are skipped, null or malformed URLs have no tokens, and duplicate rows are all counted.
    Other columns are ignored. Empty input gives no rules.

    Args:
        examples: `url` and the boolean `unwanted`.
    """
    verdict = when(col("unwanted"), BLOCK).otherwise(ALLOW).alias("verdict")
    examples = examples.filter("unwanted IS NOT NULL").select(
        url_tokens("url").alias("tokens"), verdict
    )
    with scratch(examples.sparkSession, "url-rules") as materialize:
        examples = materialize(
            examples.withColumn("example", monotonically_increasing_id())
        )
        total = examples.count()
        min_count = max(config.min_count, math.ceil(config.min_support * total), 1)
        if total < min_count:
            return []
        baskets = _build_baskets(examples, min_count, materialize)
        is_small = F.size("tokens") <= config.basket_tokens
        itemsets = _mine_frequent_itemsets(baskets.filter(is_small), min_count, config)
        itemsets = sorted(
            itemsets
            | _mine_itemsets_levelwise(
                baskets, baskets.filter(~is_small), min_count, config
            )
        )
        matches = examples.select(
            explode(_match_itemsets(itemsets, col("tokens"))).alias("number"), "verdict"
        )
        counts = matches.groupBy("number", "verdict").count().collect()

    match_counts = Counter()
    for idx, _, count in counts:
        match_counts[idx] += count
    rules = [
        TokenRule(itemsets[idx], verdict, count, count / match_counts[idx])
        for idx, verdict, count in counts
    ]
    rules = [
        rule
        for rule in rules
        if rule.support >= min_count and rule.confidence >= config.min_confidence
    ]
    confidence = {(rule.tokens, rule.verdict): rule.confidence for rule in rules}

    def is_nonredundant(rule: TokenRule) -> bool:
        subsets = (
            subset
            for size in range(1, len(rule.tokens))
            for subset in combinations(rule.tokens, size)
        )
        return all(
            confidence.get((subset, rule.verdict), 0) < rule.confidence
            for subset in subsets
        )

    return sorted(
        filter(is_nonredundant, rules),
        key=lambda rule: (-rule.confidence, -rule.support, len(rule.tokens), rule),
    )


def classify_urls(
    pages: DataFrame,
    mined_rules: Sequence[TokenRule],
    site_rules: Sequence[SiteRule] = (),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `mined_rule` and its `confidence` for each row of `pages`.

    The longest matching site rule takes precedence, with ties going to the first. Otherwise the first matching mined
    rule applies, and unmatched URLs are allowed. A null or empty URL, or one without `://`, has an empty host and
    path. URLs are never truncated, and other columns are ignored.

    Args:
        pages: `page_id` and `url`.
        site_rules: hand-written rules. Keep this list short, as the rules are evaluated sequentially.
    """
    site_match = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in reversed(
        sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    ):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        site_match = when(is_match, rule_struct).otherwise(site_match)

    parts = url_host("url").alias("host"), url_path("url").alias("path")
    parsed = pages.select(
        "page_id",
        *parts,
        _strongest_matching_rule(mined_rules, url_tokens("url")).alias("by_tokens"),
    )
    return parsed.withColumn("by_site", site_match).select(
        "page_id",
        "host",
        "path",
        "by_site.rule",
        coalesce("by_site.verdict", "by_tokens.verdict", lit(ALLOW)).alias("verdict"),
        array_join("by_tokens.tokens", " ").alias("mined_rule"),
        "by_tokens.confidence",
    )


class _InvertedIndex:
    """An inverted index of itemsets, each keyed by its token that occurs in the fewest itemsets."""

    def __init__(self, itemsets: Sequence[tuple[str, ...]]) -> None:
        token_counts = Counter(token for tokens in itemsets for token in tokens)
        self._postings: dict[str, list[tuple[int, frozenset[str]]]] = {}
        for idx, tokens in enumerate(itemsets):
            self._postings.setdefault(min(tokens, key=token_counts.get), []).append(
                (idx, frozenset(tokens))
            )

    def within(self, tokens: Sequence[str]) -> list[int]:
        """Return the indices of the itemsets that are subsets of `tokens`."""
        token_set = set(tokens)
        return [
            idx
            for token in tokens
            for idx, itemset in self._postings.get(token, ())
            if itemset <= token_set
        ]


def _match_itemsets(itemsets: Sequence[tuple[str, ...]], tokens: Column) -> Column:
    index = _InvertedIndex(itemsets)

    @arrow_udf("array<int>")
    def find_matches(urls: pa.Array) -> pa.Array:
        return pa.array(
            [index.within(url) for url in urls.to_pylist()], pa.list_(pa.int32())
        )

    return find_matches(tokens)


def _strongest_matching_rule(rules: Sequence[TokenRule], tokens: Column) -> Column:
    index = _InvertedIndex([rule.tokens for rule in rules])
    rule_type = pa.struct(
        {
            "tokens": pa.list_(pa.string()),
            "verdict": pa.string(),
            "confidence": pa.float64(),
        }
    )
    rule_array = pa.array(
        [(rule.tokens, rule.verdict, rule.confidence) for rule in rules], rule_type
    )

    @arrow_udf("tokens array<string>, verdict string, confidence double")
    def find_strongest_rule(urls: pa.Array) -> pa.Array:
        return rule_array.take(
            pa.array(
                [min(index.within(url), default=None) for url in urls.to_pylist()],
                pa.int32(),
            )
        )

    return find_strongest_rule(tokens)


def _extract_url_part(url: Column | str, pattern: str) -> Column:
    return regexp_extract(coalesce(url, lit("")), pattern, 1)


def _build_baskets(
    examples: DataFrame, min_count: int, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each example's `verdict` and sorted `tokens`, keeping tokens found in at least `min_count` examples."""
    occurrences = examples.select(
        "example", "verdict", explode("tokens").alias("token")
    )
    frequent_tokens = materialize(
        occurrences.groupBy("token").count().filter(col("count") >= min_count)
    )
    baskets = occurrences.join(frequent_tokens, "token", "left_semi").groupBy(
        "example", "verdict"
    )
    return materialize(
        baskets.agg(sort_array(collect_list("token")).alias("tokens")).drop("example")
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, config: RuleMiningConfig
) -> set[tuple[str, ...]]:
    """Use FP-growth to find itemsets that occur at least `min_count` times with the same verdict.

    Each basket has a bounded number of small subsets, so the result size is at most that bound divided by the
    minimum support.
    """
    total = baskets.count()
    if total < min_count:
        return set()
    items = baskets.select(array_append("tokens", col("verdict")).alias("items"))
    itemsets = FPGrowth(minSupport=(min_count - 0.5) / total).fit(items).freqItemsets
    tokens = array_sort(array_except("items", lit([ALLOW, BLOCK])))
    with_label = itemsets.filter(
        (F.size(tokens) < F.size("items"))
        & F.size(tokens).between(1, config.rule_tokens)
    )
    return {tuple(itemset) for (itemset,) in with_label.select(tokens).collect()}


def _mine_itemsets_levelwise(
    baskets: DataFrame,
    large_baskets: DataFrame,
    min_count: int,
    config: RuleMiningConfig,
) -> set[tuple[str, ...]]:
    """Mine frequent itemsets level-wise from the tokens in `large_baskets`, counting support over all `baskets`.

    An itemset is redundant if a proper subset matches the same URLs or only URLs with a single verdict. Its supersets
    are then redundant too, so tokens that always co-occur add no larger itemsets, however many there are.
    """
    tokens = {
        token
        for (token,) in large_baskets.select(explode("tokens")).distinct().collect()
    }
    blocked_count = count_if(col("verdict") == BLOCK).alias("blocked")
    baskets = baskets.groupBy("tokens").agg(blocked_count, F.count("*").alias("urls"))
    itemsets, frontier = set(), {(): 2**63 - 1}
    for size in range(1, config.rule_tokens + 1):
        if not tokens:
            break
        counts = _extend_itemsets(baskets, frontier, tokens, size).groupBy(
            "tokens", "urls_of_part"
        )
        counts = counts.agg(
            F.sum("blocked").alias("blocked"), F.sum("urls").alias("urls")
        )
        level = counts.filter(
            f"greatest(blocked, urls - blocked) >= {min_count} AND urls < urls_of_part"
        ).collect()
        itemsets |= {tuple(row.tokens) for row in level}
        frontier = {
            tuple(row.tokens): row.urls for row in level if 0 < row.blocked < row.urls
        }
        tokens = set().union(*frontier)
    return itemsets


def _extend_itemsets(
    baskets: DataFrame,
    subset_counts: Mapping[tuple[str, ...], int],
    tokens: set[str],
    size: int,
) -> DataFrame:
    """Generate each basket's candidate itemsets of `size` tokens whose immediate subsets are all in `subset_counts`.

    `urls_of_part` holds the minimum URL count among those subsets.
    """

    def generate_candidates(basket: dict) -> Iterator[dict]:
        items = [token for token in basket["tokens"] if token in tokens]
        for prefix in filter(subset_counts.get, combinations(items, size - 1)):
            for candidate in (
                (*prefix, token) for token in items if not prefix or token > prefix[-1]
            ):
                if min_subset_count := min(
                    subset_counts.get(subset, 0)
                    for subset in combinations(candidate, size - 1)
                ):
                    yield basket | {
                        "tokens": candidate,
                        "urls_of_part": min_subset_count,
                    }

    def extend_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for basket in batch.to_pylist()
            for row in generate_candidates(basket)
        )
        return map(
            pa.RecordBatch.from_pylist, map(list, batched(rows, _ROWS_PER_BATCH))
        )

    return baskets.mapInArrow(
        extend_partition,
        "tokens array<string>, blocked bigint, urls bigint, urls_of_part bigint",
    )
