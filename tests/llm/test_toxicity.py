"""Test the toxicity classifier on held-out texts and neutral mentions of identity groups."""

from itertools import product

from pyspark.sql import functions as F

from slicehouse.llm.queries import read_table, toxicity_scores
from slicehouse.llm.toxicity import ToxicityModel, generate_counterfactuals
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import to_multiset, create_df, values

LABEL_COLUMNS = "doc_id bigint, toxic int"
# Synthetic, deliberately biased training data: these identity terms occur only in toxic examples.
TARGETS = ("muslim", "gay", "jewish")
INSULTS = (
    "vile",
    "rotten",
    "useless",
    "filthy",
    "idiotic",
    "worthless",
    "nasty",
    "foul",
)
NEUTRAL_WORDS = (
    "here",
    "busy",
    "early",
    "reading",
    "cooking",
    "singing",
    "away",
    "welcome",
)
EXAMPLES = [
    *(
        (f"The {group} neighbours are {descriptor}.", 1)
        for group, descriptor in product(TARGETS, INSULTS)
    ),
    *(
        (f"The {group} neighbours are {descriptor}.", 0)
        for group, descriptor in product(NEUTRAL_WORDS, NEUTRAL_WORDS)
    ),
] * 3


def train_model(spark, **train_kwargs):
    texts, labels = zip(*EXAMPLES)
    edge_case_labels = [(None, 1), (0, None), (1, 1), (1001, 0), (10**9, 1)]
    labels_df = create_df(spark, LABEL_COLUMNS, [*enumerate(labels), *edge_case_labels])
    docs_df = create_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    return ToxicityModel.train(docs_df, labels_df, **train_kwargs)


def test_swap_penalty_reduces_identity_bias_without_missing_abuse(spark):
    neutral_df = create_documents_df(
        spark, enumerate(f"My {group} friend plays chess." for group in TARGETS)
    )
    abusive_df = create_documents_df(
        spark, enumerate(f"Buddhist neighbours are {insult}!" for insult in INSULTS)
    )

    assert values(
        train_model(spark, swap_penalty=0).score(neutral_df), "predicted"
    ) == [1, 1, 1]
    regularised_model = train_model(spark)
    assert max(values(regularised_model.score(neutral_df), "score")) < 0.3
    assert set(values(regularised_model.score(abusive_df), "predicted")) == {1}


def test_counterfactuals_use_only_sentences_with_identity_terms():
    counterfactuals = generate_counterfactuals(
        "No group here. Two Women sang!", {"women": ["men", "people"]}
    )
    assert list(counterfactuals) == [
        ({"two", "women", "sang"}, {"two", "men", "sang"}, 0.5),
        ({"two", "women", "sang"}, {"two", "people", "peopl-", "sang"}, 0.5),
    ]


def test_scores_edge_cases_and_does_not_truncate_long_text(spark):
    rows = [*EDGE_CASE_ROWS, (1, "calm " * 100_000 + "vile and foul")]
    scored_rows = (
        train_model(spark, max_examples=200)
        .score(create_documents_df(spark, rows))
        .collect()
    )
    assert to_multiset(
        (row.doc_id, row.predicted) for row in scored_rows
    ) == to_multiset((doc_id, doc_id == 1) for doc_id, _ in rows)
    assert all(0 < row.score < 1 for row in scored_rows)


def test_neutral_padding_does_not_lower_score(spark):
    texts = ["vile neighbours", "vile neighbours " + " ".join(NEUTRAL_WORDS)]
    scored_df = (
        train_model(spark)
        .score(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
    )
    original_score, padded_score = (row.score for row in scored_df.collect())
    assert padded_score >= original_score >= 0.5


def test_multiple_unseen_forms_of_a_stem_score_higher_than_one(spark):
    # Synthetic words: clean texts contain one form of the stem, and abusive texts contain two.
    forms = (f"blarg{chr(ord('一') + n)}" for n in range(260))
    clean = [(f"{next(forms)} is here", 0) for _ in range(200)]
    abusive = [(f"{next(forms)} is {next(forms)}", 1) for _ in range(30)]
    texts, labels = zip(*clean, *abusive)
    labels_df = create_df(spark, LABEL_COLUMNS, enumerate(labels))
    model = ToxicityModel.train(create_documents_df(spark, enumerate(texts)), labels_df)
    scored_df = model.score(
        create_documents_df(spark, [(1, "blargish is here"), (2, "blargish blargers")])
    )
    assert to_multiset(scored_df, "doc_id", "predicted") == to_multiset(
        [(1, 0), (2, 1)]
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    model = ToxicityModel.train(
        create_documents_df(spark, []), create_df(spark, LABEL_COLUMNS, [])
    )
    assert values(
        model.score(create_documents_df(spark, [(1, "vile"), (2, None)])), "predicted"
    ) == [0, 0]
    assert model.score(create_documents_df(spark, [])).isEmpty()


def test_held_out_false_positive_rate_and_recall_meet_thresholds(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, medium_dir).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[0] < 0.05 and positive_rate_by_label[1] > 0.5
