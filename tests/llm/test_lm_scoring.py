"""Test the backoff automaton against the smoothing formula applied to in-memory n-gram counts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from slicehouse.llm.lm_scoring import score_documents
from slicehouse.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents_df,
    generate_overlapping_texts,
    words,
)
from tests.support import to_multiset

START, END = ("start",), ("end",)
STRENGTH = 2.5


class ReferenceNgramModel:
    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.events(text)
            for start in range(len(ngram))
        )
        self.histories = Counter(ngram[:-1] for ngram in self.grams.elements())
        self.vocabulary = [ngram[0] for ngram in self.grams if len(ngram) == 1]

    def events(self, text):
        tokens = (START, *words(ascii_lower(text)), END)
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.grams[ngram] + 0.5) / (
                self.histories[()] + (len(self.vocabulary) + 1) / 2
            )
        pseudocount = STRENGTH * self.probability(ngram[1:])
        return (self.grams[ngram] + pseudocount) / (
            self.histories[ngram[:-1]] + STRENGTH
        )

    def row(self, doc_id, text):
        ngrams = self.events(text)
        in_vocab_count = sum(ngram[-1:] in self.grams for ngram in ngrams)
        unigram_score = sum(
            math.log10(self.probability(ngram[-1:])) for ngram in ngrams
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            in_vocab_count,
            unigram_score,
            score,
            self.histories[()],
        )


@pytest.mark.parametrize(
    "order, block_bytes", [(1, 5000), (2, 700), (3, 10**6), (4, 2000)]
)
def test_scores_match_smoothed_reference_model(spark, order, block_bytes):
    rows = [*generate_overlapping_texts(order, 80, vocabulary=15), *EDGE_CASE_ROWS]
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 3], order
    )
    is_training = F.pmod("doc_id", F.lit(3)) != 0
    scored_df = score_documents(
        create_documents_df(spark, rows), is_training, order, STRENGTH, block_bytes
    )

    def sort_results(results):
        return sorted(
            (-1 if doc_id is None else doc_id, *rest) for doc_id, *rest in results
        )

    expected = sort_results(model.row(*row) for row in rows)
    assert sort_results(scored_df.collect()) == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]

    history = (START, "w1", "w2")[: order - 1]
    outcomes = [*model.vocabulary, "never seen"]
    assert sum(
        model.probability((*history, word)) for word in outcomes
    ) == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, medium_dir):
    held_out_df = language_model_scores(spark, medium_dir).filter("held_out")
    score, unigram_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.98 * unigram_score


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_documents(
        create_documents_df(spark, [(1, "a b"), (2, None)]), F.lit(False)
    )
    assert to_multiset(scored_df) == to_multiset(
        [(1, 3, 0, 0.0, 0.0, 0), (2, 1, 0, 0.0, 0.0, 0)]
    )
    assert score_documents(create_documents_df(spark, []), F.lit(True)).isEmpty()
