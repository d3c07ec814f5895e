"""A toxicity classifier regularised with counterfactual logit pairing (Garg et al., 2019).

Abusive text often names the group it targets, so a naive classifier learns that identity terms are
toxic. Here each labelled sentence with an identity term is paired with copies that substitute
another identity term or a neutral one, and any score difference within a pair is penalised.

Term weights are non-negative, so benign words cannot offset abuse. Separately weighted length
features compensate for the terms that long texts contain by chance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicehouse.llm.batches import encode_text_column, map_texts, slice_batches
from slicehouse.llm.documents import select_ids_and_texts, materialize_and_clean_shuffle
from slicehouse.llm.logistic import Example, CounterfactualPair, fit_logistic, sigmoid
from slicehouse.session import repartition_if_small

# Terms for groups of people. Terms on the same line are interchangeable; the first is neutral.
IDENTITY_TERMS = (
    "local christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "local african american arab asian european hispanic indian mexican chinese black white",
    "local gay lesbian bisexual queer transgender trans nonbinary heterosexual straight",
    "local male female elderly young disabled blind deaf autistic",
    "people christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "people africans americans arabs asians europeans indians mexicans immigrants refugees",
    "people men women boys girls gays lesbians",
    "person man woman boy girl jew immigrant refugee",
)
WORD_PATTERN = re.compile(r"\w+")
SENTENCE_END_PATTERN = re.compile(r"[.!?\n]+")
# Prefixes of these lengths are used as stems, so inflected forms of a word share features.
STEM_LENGTHS = (5, 6, 7)
# A text gets one length feature for each power of two that its distinct word count reaches.
LENGTH_FEATURES = {2**power: f"#{2**power}" for power in range(4, 16)}
# The log-likelihood ratio that 1% of uninformative terms reach by chance.
SIGNIFICANCE_THRESHOLD = 3.3


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over a text's term and length features."""

    weights: dict[str, float]
    intercept: float

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 100_000,
        vocabulary_size: int = 4096,
        swap_penalty: float = 1.0,
        sparsity: float = 0.3,
        identity_terms: Sequence[str] = IDENTITY_TERMS,
    ) -> ToxicityModel:
        """Train on the `documents` that have a label in `labels` (`doc_id`, `toxic` as 0 or 1).

        Samples at most `max_examples` ids by hash and selects up to `vocabulary_size` terms most
        associated with toxicity. `swap_penalty` penalises the change in a sentence's logit when an
        identity term is swapped. `sparsity` is the L1 penalty for a barely significant term. More
        significant terms are penalised much less (Zou, 2006), favouring stems over inflected forms.

        Null labels and ids are skipped, and an id with conflicting labels is treated as toxic. With
        no training examples, the model always predicts non-toxic.
        """
        examples = repartition_if_small(
            _get_labelled_texts(documents, labels, max_examples)
        )
        significant_terms = _select_significant_terms(examples, vocabulary_size)
        vocabulary = significant_terms | dict.fromkeys(
            LENGTH_FEATURES.values(), SIGNIFICANCE_THRESHOLD
        )
        term_to_index = {term: index for index, term in enumerate(vocabulary)}

        weights, intercept = fit_logistic(
            _collect_training_examples(examples, term_to_index),
            len(vocabulary),
            l1=sparsity
            * (SIGNIFICANCE_THRESHOLD / np.fromiter(vocabulary.values(), float)) ** 2,
            l2=0.03,
            swaps=_build_counterfactual_pairs(
                examples,
                term_to_index,
                _build_identity_substitutes(identity_terms),
                swap_penalty,
            ),
            non_negative=len(significant_terms),
        )
        term_weights = zip(vocabulary, weights.tolist())
        return cls({term: weight for term, weight in term_weights if weight}, intercept)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, toxicity probability `score` and `predicted` label.

        Null and empty texts are scored by the intercept alone, and exactly 0.5 predicts toxic.
        Texts are scored independently and without truncation, so null ids and duplicate rows pass
        through. Other columns are ignored, and empty input returns an empty result.
        """
        weights = self.weights
        intercept = self.intercept
        extract_features = _make_term_extractor(self.weights)

        def score_batch(texts: list[bytes]) -> list[np.ndarray]:
            logits = np.array(
                [fsum(map(weights.get, extract_features(text))) for text in texts]
            )
            return [sigmoid(logits + intercept)]

        scored = map_texts(select_ids_and_texts(documents), score_batch, "score double")
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def words_of(text: str) -> set[str]:
    """Return the distinct lowercased words in a text."""
    return set(WORD_PATTERN.findall(text.lower()))


def extract_terms(words: set[str]) -> set[str]:
    """Return the words, their stems (`idiot-`) and markers for stems of several words (`idiot+`)."""
    stem_counts = Counter(
        [word[:n] for n in STEM_LENGTHS for word in words if len(word) > n]
    )
    shared_stems = [stem + "+" for stem, count in stem_counts.items() if count > 1]
    return words.union([stem + "-" for stem in stem_counts], shared_stems)


def generate_counterfactuals(
    text: str, substitutes: Mapping[str, Sequence[str]]
) -> Iterator[tuple[set[str], set[str], float]]:
    """Yield each sentence's terms before and after an identity term swap, with the swap's weight.

    The weights of all swaps of one term in one sentence sum to 1.
    """
    for words in map(words_of, SENTENCE_END_PATTERN.split(text)):
        for identity_term in substitutes.keys() & words:
            before = extract_terms(words)
            other_words = words - {identity_term}
            for substitute in substitutes[identity_term]:
                yield before, extract_terms(other_words | {substitute}), 1 / len(
                    substitutes[identity_term]
                )


def _decode_text(text: bytes) -> str:
    return text.decode(errors="replace")


def _make_term_extractor(vocabulary: Collection[str]) -> Callable[[bytes], set[str]]:
    """Return a function that extracts a text's terms and length features found in `vocabulary`."""
    prefix_length = min(STEM_LENGTHS)
    known_terms = set(vocabulary)
    prefixes = {term[:prefix_length] for term in vocabulary}

    def extract_features(text: bytes) -> set[str]:
        words = words_of(_decode_text(text))
        terms = extract_terms(
            {word for word in words if word[:prefix_length] in prefixes}
        )
        terms.update(
            feature
            for min_words, feature in LENGTH_FEATURES.items()
            if len(words) >= min_words
        )
        return terms & known_terms

    return extract_features


def _build_identity_substitutes(identity_terms: Sequence[str]) -> dict[str, list[str]]:
    term_groups = [line.split() for line in identity_terms]
    return {
        term: sorted(
            {other for group in term_groups if term in group for other in group}
            - {term}
        )
        for term in set().union(*term_groups)
    }


def _get_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    binary_labels = labels.select(
        "doc_id", F.col("toxic").cast("boolean").cast("int").alias("toxic")
    )
    doc_labels = (
        binary_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = select_ids_and_texts(documents).join(F.broadcast(sampled_labels), "doc_id")
    # Keep one text per id so that duplicate rows can't push the count above `max_examples`.
    return materialize_and_clean_shuffle(
        texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")).drop("doc_id")
    )


def _select_significant_terms(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Map the terms most significantly associated with toxicity to their log-likelihood ratios."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            doc_counts, toxic_counts = Counter(), Counter()
            for text, label in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                terms = extract_terms(words_of(_decode_text(text)))
                doc_counts.update(terms)
                toxic_counts.update(terms if label else ())
            if doc_counts:
                columns = [
                    list(doc_counts),
                    list(doc_counts.values()),
                    [toxic_counts[term] for term in doc_counts],
                ]
                yield pa.record_batch(columns, ["term", "texts", "toxic"])

    def compute_class_llr(observed: Column, prior: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (F.sum("texts") * prior))
        ).otherwise(0.0)

    toxic_rate = examples.agg(F.avg("toxic")).first()[0]
    if toxic_rate in (None, 0, 1):
        return {}
    counts = encode_text_column(examples).mapInArrow(
        count_terms, "term string, texts bigint, toxic bigint"
    )
    n_toxic = F.sum("toxic")
    n_non_toxic = F.sum("texts") - F.sum("toxic")
    llr = compute_class_llr(n_toxic, toxic_rate) + compute_class_llr(
        n_non_toxic, 1 - toxic_rate
    )
    is_overrepresented = n_toxic > F.sum("texts") * toxic_rate
    scored_terms = counts.groupBy("term").agg(
        F.when(is_overrepresented, llr).alias("evidence")
    )
    significant_terms = scored_terms.filter(F.col("evidence") >= SIGNIFICANCE_THRESHOLD)
    return dict(significant_terms.orderBy(F.desc("evidence"), "term").take(max_terms))


def _get_feature_indices(
    terms: set[str], term_to_index: Mapping[str, int]
) -> tuple[int, ...]:
    return tuple(sorted(map(term_to_index.get, term_to_index.keys() & terms)))


def _collect_training_examples(
    examples: DataFrame, term_to_index: Mapping[str, int]
) -> list[Example]:
    extract_features = _make_term_extractor(term_to_index)

    def featurize_batch(texts: list[bytes]) -> list[list[tuple[int, ...]]]:
        return [
            [
                _get_feature_indices(extract_features(text), term_to_index)
                for text in texts
            ]
        ]

    grouped = map_texts(examples, featurize_batch, "features array<int>").groupBy(
        "features", "toxic"
    )
    return [Example(*row) for row in sorted(grouped.count().collect())]


def _build_counterfactual_pairs(
    examples: DataFrame,
    term_to_index: Mapping[str, int],
    substitutes: Mapping[str, Sequence[str]],
    penalty: float,
) -> list[CounterfactualPair]:
    """Aggregate the features that swaps remove and add. Only identity terms and their stems vary."""

    def compute_feature_diffs(text: bytes) -> list[tuple[list[int], list[int], float]]:
        weights: Counter = Counter()
        for before, after, weight in generate_counterfactuals(
            _decode_text(text), substitutes
        ):
            weights[
                _get_feature_indices(before - after, term_to_index),
                _get_feature_indices(after - before, term_to_index),
            ] += weight
        return [
            (list(removed), list(added), weight)
            for (removed, added), weight in weights.items()
        ]

    output_schema = (
        "swaps array<struct<lost: array<int>, gained: array<int>, share: double>>"
    )
    feature_diffs = map_texts(
        examples, lambda texts: [list(map(compute_feature_diffs, texts))], output_schema
    )
    pair_weights = (
        feature_diffs.select(F.inline("swaps")).groupBy("lost", "gained").sum("share")
    )
    return [
        CounterfactualPair(removed, added, penalty * weight)
        for removed, added, weight in sorted(pair_weights.collect())
    ]
