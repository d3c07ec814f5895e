"""Test the predefined text queries against their reference SQL, and test the corpus pipeline."""

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slicehouse.llm import queries
from slicehouse.llm.documents import materialize_and_clean_shuffle
from slicehouse.statements import read_statement
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import to_multiset, values


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_duplicate_groups,
        queries.repeated_passages_removed,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_reference_sql(spark, small_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{small_dir}/{name}.parquet'")
    expected = connection.sql(read_statement(query))
    actual_df = query(spark, small_dir)
    assert actual_df.columns == expected.columns
    assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def test_fingerprints_are_sixteen_hex_digits(spark, small_dir):
    groups_df = queries.near_duplicate_groups(spark, small_dir)
    assert groups_df.filter(~F.col("fingerprint").rlike("^[0-9a-f]{16}$")).isEmpty()


def test_each_stage_removes_expected_documents(spark, small_dir):
    corpus_df = queries.read_table(spark, small_dir, "documents")
    uncontaminated_df = queries.benchmark_contamination(spark, small_dir).filter(
        "n_hit = 0"
    )
    rows_by_length = (
        corpus_df.join(uncontaminated_df, "doc_id")
        .orderBy(F.desc("n_words"), "doc_id")
        .collect()
    )
    longest_text = rows_by_length[0].text
    median_text = rows_by_length[len(rows_by_length) // 2].text
    benchmark_text = queries.read_table(spark, small_dir, "benchmark").first().text
    texts = [
        longest_text,
        median_text,
        "1 + 1 = 2",
        longest_text.replace(" ", " \n"),
        longest_text + " the",
        benchmark_text,
    ]

    docs_df = create_documents_df(spark, enumerate(texts))
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize_and_clean_shuffle(stage(spark, docs_df, small_dir))
        doc_ids_by_stage.append(values(docs_df, "doc_id"))
    assert doc_ids_by_stage == [
        [0, 1, 3, 4, 5],
        [0, 1, 4, 5],
        [0, 1, 5],
        [0, 1],
        [0, 1],
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, small_dir, name, stage):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "source", F.lit(None).cast("string")
    )
    result_df = stage(spark, docs_df, small_dir)
    if name == "tokenization":
        assert to_multiset(result_df, "doc_id") == to_multiset(docs_df, "doc_id")
    else:
        assert result_df.dtypes == docs_df.dtypes and to_multiset(
            result_df
        ) <= to_multiset(docs_df)
    assert stage(spark, docs_df.limit(0), small_dir).isEmpty()


def test_pipeline_retains_most_documents(spark, small_dir):
    total_docs = queries.read_table(spark, small_dir, "documents").count()
    token_counts = values(corpus_pipeline.run(spark, small_dir), "n_tokens")
    assert 0.85 * total_docs < len(token_counts) < total_docs and token_counts[0] > 0
