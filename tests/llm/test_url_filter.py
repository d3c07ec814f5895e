"""Test URL rules on hand-written cases and the classifier on unseen URLs. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from slicehouse.llm.queries import URL_RULES
from slicehouse.llm.url_examples import generate_seed_urls
from slicehouse.llm.url_filter import UrlModel, classify_urls
from tests.llm.corpus import get_physical_plan
from tests.support import to_multiset, create_df, values

# Each case is a URL followed by its expected host, path, rule and verdict.
URL_CASES = [
    (
        "http://A.Example.COM/en/x?q#f",
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
    (
        "x://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://casino.example.com/EN/", "casino.example.com", "/EN/", "com/", "allow"),
    ("http://example.net/fr/a://b", "example.net", "/fr/a://b", "net/fr/", "block"),
    ("http://example.net/es", "example.net", "/es", None, "allow"),
    ("http://example.com?to=/en/", "example.com", "", None, "allow"),
    ("http://Ü.example.com:80/\n", "Ü.example.com:80", "/\n", None, "allow"),
    ("http://casino.example.org/", "casino.example.org", "/", None, "block"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture(scope="module")
def model(spark):
    return UrlModel.train(generate_seed_urls(spark))


def create_pages_df(spark, urls):
    pages_df = create_df(
        spark, "page_id bigint, url string", ((None, url) for url in urls)
    )
    return pages_df.withColumns(
        {name: F.lit(0) for name in ("host", "path", "rule", "score")}
    )


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    classified_df = classify_urls(
        create_pages_df(spark, [url for url, *_ in URL_CASES]), model, URL_RULES
    )
    assert to_multiset(classified_df, "host", "path", "rule", "verdict") == to_multiset(
        row[1:] for row in URL_CASES
    )


def test_model_generalises_to_unseen_spellings(spark, model):
    blocked_urls = [
        "x://royalcasinos.test/",
        "x://p0ker-jackpots.test/a",
        "x://a.test/" + "z" * 10**5,
    ]
    blocked_urls[-1] += "/roulette/slots"
    allowed_urls = [
        "x://town-libraries.test/hours",
        "x://qzv.test/",
        "x://railroads.test/maps",
    ]
    assert not values(
        classify_urls(create_pages_df(spark, blocked_urls), model).filter(
            "verdict <> 'block'"
        ),
        "host",
    )
    assert not values(
        classify_urls(create_pages_df(spark, allowed_urls), model).filter(
            "verdict <> 'allow'"
        ),
        "host",
    )


def test_held_out_accuracy_exceeds_threshold(spark):
    labelled_df = generate_seed_urls(spark)
    is_held_out = F.crc32("url") % 4 == 0
    model = UrlModel.train(labelled_df.filter(~is_held_out), max_examples=800)
    classified_df = classify_urls(
        labelled_df.filter(is_held_out).withColumnRenamed("blocked", "page_id"), model
    )
    is_correct = (F.col("verdict") == "block") == (F.col("page_id") == 1)
    assert classified_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.95


def test_classification_prunes_columns_and_avoids_shuffles_and_python_udfs(
    spark, model, small_dir
):
    plan = get_physical_plan(
        classify_urls(
            spark.read.parquet(f"{small_dir}/pages.parquet"), model, URL_RULES
        )
    )
    assert not any(
        keyword in plan for keyword in ("Exchange", "Python", "Arrow", "html")
    )


def test_model_trained_without_labels_allows_all_urls(spark):
    model = UrlModel.train(
        create_df(spark, "url string, blocked int", [("x://a.test/", None)])
    )
    assert values(
        classify_urls(create_pages_df(spark, ["x://casino.test/"]), model), "verdict"
    ) == ["allow"]
    assert classify_urls(create_pages_df(spark, []), model).isEmpty()
