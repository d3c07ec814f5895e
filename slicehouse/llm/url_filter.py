"""URL filtering with explicit rules and a fallback classifier for URLs that match no rule.

The classifier is a logistic regression on hashed character n-grams of host and path. Its sparse
weights are inlined in the query plan, so scoring is one projection with no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicehouse.llm.logistic import Example, fit_logistic
from slicehouse.llm.urls import host_of, path_of

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
# Weights are inlined in the query plan as fixed-point integers with six decimal places.
WEIGHT_SCALE = 1e6


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for `host` and all its subdomains, limited to the `path` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The host and path, concatenated as in a URL."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier with non-zero `weights` keyed by 32-bit n-gram hash, and an `intercept`."""

    weights: dict[int, float]
    intercept: float

    @classmethod
    def train(
        cls,
        labelled_urls: DataFrame,
        *,
        max_examples: int = 20_000,
        l1_penalty: float = 0.2,
    ) -> UrlModel:
        """Train on the `url` column and its `blocked` label (1 for blocked, 0 for allowed).

        At most `max_examples` distinct rows are used, sampled by hash. Unlabelled rows are
        skipped. With no training examples, the model blocks nothing.
        """
        blocked = F.col("blocked").cast("boolean").cast("int").alias("blocked")
        deduplicated = (
            labelled_urls.select("url", blocked).dropna(subset="blocked").distinct()
        )
        sample = deduplicated.orderBy(F.xxhash64("url"), "blocked").limit(max_examples)
        rows = sample.select(
            _hashed_ngram_features(host_of("url"), path_of("url")), "blocked"
        ).collect()
        hashes = sorted({ngram for ngrams, _ in rows for ngram in ngrams})
        feature_index = {ngram: index for index, ngram in enumerate(hashes)}
        examples = [
            Example([feature_index[ngram] for ngram in ngrams], label)
            for ngrams, label in rows
        ]
        weights, intercept = fit_logistic(examples, len(hashes), l1=l1_penalty, l2=0.1)
        hash_weights = zip(hashes, weights.tolist())
        return cls(
            {ngram: weight for ngram, weight in hash_weights if weight}, intercept
        )

    def score(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked."""
        weights = F.transform(
            _hashed_ngram_features(host, path), _make_weight_lookup(self.weights)
        )
        total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
        return 1 / (1 + F.exp(-(total / WEIGHT_SCALE + self.intercept)))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each page's `page_id`, the `host` and `path` of its `url`, and a `verdict`.

    The longest matching rule applies and is recorded in `rule`; ties go to the first one listed.
    If no rule matches, `rule` is null and the page is blocked when `score` >= `threshold`.

    A null URL, or one without `://`, has an empty host and path and is scored by the intercept.
    URLs are processed independently and without truncation, so null ids and duplicate rows pass
    through. Other columns are ignored, and empty input produces an empty result.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(rule.fits(host, path), F.array(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    url_parts = pages.select(
        "page_id", host_of("url").alias("host"), path_of("url").alias("path")
    )
    scored = url_parts.withColumns(
        {
            "ruling": F.coalesce(*rule_matches, F.lit(None).cast("array<string>")),
            "score": model.score(host, path),
        }
    )
    predicted = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        *url_parts.columns,
        F.col("ruling")[0].alias("rule"),
        F.coalesce(F.col("ruling")[1], predicted).alias("verdict"),
        "score",
    )


def _hashed_ngram_features(host: Column, path: Column) -> Column:
    """Return a URL's distinct n-gram hashes. Runs of punctuation collapse to one separator."""
    normalized = F.regexp_replace(F.lower(F.concat(host, path)), r"[^\p{L}\p{N}]+", " ")
    padded = F.concat(F.lit(" "), normalized, F.lit(" "))
    # A lookahead finds overlapping n-grams in one pass, where substrings would take quadratic time.
    ngrams = [
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{n}}}))"), 1) for n in NGRAM_LENGTHS
    ]
    return F.array_distinct(F.transform(F.concat(*ngrams), lambda ngram: F.hash(ngram)))


def _make_weight_lookup(weights: dict[int, float]) -> Callable[[Column], Column]:
    """Build a constant-time lookup from n-gram hash to scaled weight, defaulting to 0.

    Spark map lookups are linear scans, so the weights are encoded as a hash table in a single
    literal instead, with fixed-width buckets of the form `0|hash:weight|hash:weight|`.
    """
    buckets = ["0|"] * (len(weights) + 1)
    for ngram_hash, weight in weights.items():
        buckets[
            ngram_hash % len(buckets)
        ] += f"{ngram_hash}:{round(weight * WEIGHT_SCALE)}|"
    width = max(map(len, buckets))
    hash_table = F.lit("".join(bucket.ljust(width) for bucket in buckets).encode())

    def lookup_weight(ngram_hash: Column) -> Column:
        bucket = F.substring(
            hash_table, F.pmod(ngram_hash, F.lit(len(buckets))) * width + 1, width
        ).cast("string")
        after_key = F.split_part(
            bucket, F.concat(F.lit("|"), ngram_hash, F.lit(":")), F.lit(-1)
        )
        return F.substring_index(after_key, "|", 1).cast("bigint")

    return lookup_weight
