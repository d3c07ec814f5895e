"""Language identification by Bayesian fusion of text, HTML and URL signals.

    P(language L | all) is proportional to P(text | L) P(declared | L) P(suffix | L) P(L | host)

The last factor is a prior estimated from the host's other texts. It is smoothed towards the rest of
the host's domain, which is in turn smoothed towards the rest of the corpus. The text likelihood
dominates for long texts, while short texts depend more on the other signals.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicehouse.llm.batches import map_texts
from slicehouse.llm.documents import (
    document_key,
    materialize_and_clean_shuffle,
    text_or_empty,
    exclude_documents,
)
from slicehouse.llm.language_profiles import (
    UNDETERMINED,
    LanguageProfiles,
    primary_language,
)
from slicehouse.llm.urls import domain_of, host_of, suffix_of
from slicehouse.operators.lookup import lookup_join
from slicehouse.session import repartition_if_small

# Top-level domains with a single dominant language.
TLDS_BY_LANGUAGE = {
    "de": "at de li",
    "en": "au edu gov ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "ao br pt",
    "ru": "ru su",
    "sv": "se",
    "tr": "tr",
    "zh": "cn hk tw",
}
# Likelihood ratios: P(hint | text is in the hinted language) / P(hint | another language).
DECLARED_ODDS, SUFFIX_ODDS = 20.0, 5.0
# Smoothing pseudocount: a host or domain with this many texts has the same weight as its parent.
PRIOR_STRENGTH = 5.0

LANGUAGE_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([\w-]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)""",
)
MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)


def extract_page_signals(pages: DataFrame) -> DataFrame:
    """Return `page_id` with visible `text`, `declared` language and `host` from `html` and `url`."""
    html = text_or_empty("html")
    declared_tags = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in LANGUAGE_DECLARATION_PATTERNS
    )
    return pages.select(
        "page_id",
        F.regexp_replace(html, MARKUP_PATTERN, " ").alias("text"),
        F.coalesce(*declared_tags).alias("declared"),
        host_of("url").alias("host"),
    )


def extract_document_signals(
    documents: DataFrame, key: Column | str = "doc_id"
) -> DataFrame:
    """Return language signals for plain documents, with a null `declared` and `source` as `host`."""
    source = F.col("source") if "source" in documents.columns else F.lit(None)
    null_string = F.lit(None).cast("string")
    return documents.select(
        key, "text", null_string.alias("declared"), source.cast("string").alias("host")
    )


def identify_languages(
    signals: DataFrame, profiles: LanguageProfiles, ids: Collection[str] = ("doc_id",)
) -> DataFrame:
    """Return the `ids` columns, most likely `language` and its `confidence` for each row.

    `signals` must have `text`, `declared` (a language tag) and `host` columns, all nullable. Hints
    for languages without a profile are ignored, and rows without a host share one prior. Text with
    no letters is labelled `und` with confidence 1. Ties are broken alphabetically.

    Long texts are processed in full. Null IDs pass through, and duplicate rows get identical
    results. Other columns are ignored, and empty input produces an empty result.
    """

    def score_texts(texts: list[bytes]) -> list:
        likelihoods, trigram_counts = profiles.likelihoods(texts)
        return [likelihoods.tolist(), trigram_counts > 0]

    languages = F.lit(list(profiles.languages))
    normalized = signals.select(
        F.struct(*ids).alias("ids"),
        text_or_empty().alias("text"),
        primary_language("declared").alias("declared"),
        F.lower(text_or_empty("host")).alias("host"),
    )
    scored = map_texts(
        repartition_if_small(normalized),
        score_texts,
        "by_text array<double>, has_letters boolean",
    )
    joint_likelihood = _elementwise_product(
        F.col("by_text"),
        _hint_weights(languages, F.col("declared"), DECLARED_ODDS),
        _hint_weights(languages, _language_of_suffix(suffix_of("host")), SUFFIX_ODDS),
    )
    doc_probs = materialize_and_clean_shuffle(
        scored.select(
            "ids",
            "host",
            "has_letters",
            _normalize_weights(joint_likelihood).alias("own"),
        )
    )

    host_priors = _compute_host_priors(
        doc_probs.filter("has_letters"), len(profiles.languages)
    )
    prior = _leave_one_out_prior(F.col("votes"), F.col("own"), F.col("above"))
    posterior = F.when(
        F.col("has_letters"),
        _normalize_weights(_elementwise_product(F.col("own"), prior)),
    )
    with_posterior = lookup_join(doc_probs, host_priors, "host", "left").select(
        "ids", posterior.alias("posterior")
    )
    max_posterior = F.array_max("posterior")
    language = F.element_at(
        languages, F.array_position("posterior", max_posterior).cast("int")
    )
    return with_posterior.select(
        "ids.*",
        F.coalesce(language, F.lit(UNDETERMINED)).alias("language"),
        F.coalesce(max_posterior, F.lit(1.0)).alias("confidence"),
    )


def is_accepted(
    wanted: Collection[str] | None = None, min_confidence: float = 0.5
) -> Column:
    """Check that `language` is in `wanted` (default: any but `und`) and meets `min_confidence`."""
    language = F.col("language")
    is_allowed = language != UNDETERMINED if wanted is None else language.isin(*wanted)
    return is_allowed & (F.col("confidence") >= min_confidence)


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Keep documents whose language passes `is_accepted`. Null and empty texts count as `und`."""
    signals = extract_document_signals(documents, document_key(documents).alias("doc"))
    predictions = identify_languages(signals, profiles, ids=["doc"])
    return exclude_documents(
        documents, predictions.filter(~is_accepted(wanted, min_confidence))
    )


def _compute_host_priors(doc_probs: DataFrame, n_languages: int) -> DataFrame:
    """Return the summed probabilities (`votes`) and domain-level prior (`above`) per `host`."""

    def elementwise_sum(col_name: str) -> Column:
        return F.array(*(F.sum(F.col(col_name)[i]) for i in range(n_languages)))

    host_totals = doc_probs.groupBy("host").agg(elementwise_sum("own").alias("votes"))
    hosts = materialize_and_clean_shuffle(
        host_totals.withColumn("domain", domain_of("host"))
    )
    domain_totals = hosts.groupBy("domain").agg(
        elementwise_sum("votes").alias("domain_votes")
    )
    corpus_totals = F.lit(
        [total or 0.0 for total in hosts.agg(elementwise_sum("votes")).first()[0]]
    )

    uniform_prior = F.array_repeat(F.lit(1 / n_languages), n_languages)
    corpus_prior = _leave_one_out_prior(
        corpus_totals, F.col("domain_votes"), uniform_prior
    )
    domain_prior = _leave_one_out_prior(
        F.col("domain_votes"), F.col("votes"), corpus_prior
    )
    joined = lookup_join(hosts, domain_totals, "domain")
    return materialize_and_clean_shuffle(
        joined.select("host", "votes", domain_prior.alias("above"))
    )


def _leave_one_out_prior(
    group_counts: Column, member_counts: Column, parent_prior: Column
) -> Column:
    """Compute a smoothed group prior, excluding `member_counts` to avoid double counting."""
    other_counts = F.zip_with(
        group_counts,
        member_counts,
        lambda total, count: F.greatest(total - count, F.lit(0.0)),
    )
    return _normalize_weights(
        F.zip_with(
            other_counts,
            parent_prior,
            lambda count, prior: count + PRIOR_STRENGTH * prior,
        )
    )


def _hint_weights(languages: Column, hinted_language: Column, odds: float) -> Column:
    repeated_hint = F.array_repeat(hinted_language, F.size(languages))
    return F.zip_with(
        languages,
        repeated_hint,
        lambda lang, hint: F.when(lang == hint, odds).otherwise(1.0),
    )


def _language_of_suffix(suffix: Column) -> Column:
    pairs = (
        (tld, language)
        for language, tlds in TLDS_BY_LANGUAGE.items()
        for tld in tlds.split()
    )
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(pairs))), suffix
    )


def _elementwise_product(first: Column, *others: Column) -> Column:
    for other in others:
        first = F.zip_with(first, other, lambda a, b: a * b)
    return first


def _normalize_weights(weights: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return F.transform(weights, lambda weight: weight / total)

    return F.aggregate(
        weights, F.lit(0.0), lambda acc, weight: acc + weight, divide_by_total
    )
