"""Test each language signal on ambiguous synthetic text, and check held-out accuracy."""

import pytest
from pyspark.sql import functions as F

from slicehouse.llm.language_id import (
    identify_languages,
    filter_by_language,
    extract_page_signals,
)
from slicehouse.llm.language_profiles import train_profiles
from slicehouse.llm.queries import read_table, text_languages
from tests.llm.corpus import create_documents_df
from tests.support import to_multiset, create_df

# The two training samples are symmetric, so their shared word favours neither language.
GERMAN = "zug wurz"
FRENCH = "bel cade"
EITHER = "mino"
LABELLED_SCHEMA = "text string, lang string"
EVIDENCE_SCHEMA = "doc_id bigint, text string, declared string, host string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [(f"{GERMAN} {EITHER}", "DE-at"), (f"{FRENCH} {EITHER}", "fr")]
    return train_profiles(
        create_df(spark, LABELLED_SCHEMA, [*rows, (None, "fr"), ("q", None)])
    )


def languages(spark, profiles, *rows):
    evidence_df = create_df(
        spark, EVIDENCE_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    return [
        row.language
        for row in sorted(identify_languages(evidence_df, profiles).collect())
    ]


def test_hints_resolve_ambiguous_text_without_overriding_clear_text(spark, profiles):
    assert languages(
        spark,
        profiles,
        (EITHER, "fr-CA", "a.example"),
        (EITHER, "de", "b.example"),
        (EITHER, None, "c.example.FR:8080"),
        (EITHER, "xx", "d.example.at"),
        (EITHER, "fr", "e.example.de"),
        (f"{GERMAN} " * 5, "fr", "f.example.fr"),
    ) == ["fr", "de", "fr", "de", "fr", "de"]


def test_prior_precedence_is_host_then_domain_then_corpus(spark, profiles, as_if_large):
    ambiguous_rows = [
        (EITHER, None, host)
        for host in ("de.site.test", "new.site.test", "new.test", None)
    ]
    domain_rows = [(GERMAN, None, "de.site.test")] * 20 + [
        (FRENCH, None, "www.site.test")
    ] * 60
    corpus_rows = [(GERMAN, None, "large.test")] * 200
    assert languages(spark, profiles, *ambiguous_rows, *domain_rows, *corpus_rows)[
        :4
    ] == ["de", "fr", "de", "de"]


def test_tie_resolves_to_first_language(spark, profiles):
    assert languages(spark, profiles, (EITHER, None, None)) == ["de"]


def test_filters_out_texts_with_no_known_language(spark, profiles):
    valid_rows = [
        (1, GERMAN),
        (1, GERMAN),
        (None, FRENCH),
        (2, "123 " * 50_000 + FRENCH),
    ]
    invalid_rows = [
        (3, None),
        (4, ""),
        (5, "12 + 34"),
        (6, "これは日本語の文です"),
        (1, "?"),
        (None, "!"),
    ]
    docs_df = create_documents_df(spark, valid_rows + invalid_rows)
    filtered_df = filter_by_language(docs_df, profiles)
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df, "doc_id", "text") == to_multiset(valid_rows)
    assert to_multiset(
        filter_by_language(docs_df, profiles, wanted=["de"]), "doc_id", "text"
    ) == to_multiset(valid_rows[:2])


def test_extracts_visible_text_and_declared_language(spark):
    html = [
        "<HTML class=a LANG='fr-CA'><script>x='</p>'</script><!-- <b>no</b> --><p>un&amp;deux",
        '<meta content="de" http-equiv="Content-Language"><style>p{}</style>eins < zwei<script>x',
        None,
    ]
    rows = [
        (page_id, "https://A.test/x" if page else None, page)
        for page_id, page in enumerate(html)
    ]
    signals_df = extract_page_signals(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )
    assert [
        (row.text.split(), row.declared, row.host)
        for row in sorted(signals_df.collect())
    ] == [
        (["un", "deux"], "fr-CA", "a.test"),
        (["eins", "<", "zwei"], "de", "a.test"),
        ([], None, ""),
    ]


def test_handles_empty_training_set_and_empty_input(spark, profiles):
    untrained = train_profiles(create_df(spark, LABELLED_SCHEMA, []))
    assert languages(spark, untrained, (GERMAN, "de", None)) == ["und"]
    assert languages(spark, profiles) == []


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        train_profiles(
            create_df(spark, LABELLED_SCHEMA, zip("abc", "xyz")), max_languages=2
        )


def test_held_out_accuracy_exceeds_threshold(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    held_out_df = (
        text_languages(spark, medium_dir).filter("held_out").join(labels_df, "doc_id")
    )
    is_correct = F.col("accepted") & (F.col("language") == F.col("lang"))
    assert held_out_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.98
