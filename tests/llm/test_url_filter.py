"""Test URL parsing, allow/block rules and the URL classifier. All URLs are synthetic."""

import random

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF

from reelrank.llm.url_filter import (
    UrlModel,
    UrlRule,
    fit_url_model,
    classify_urls,
    url_ngrams,
    url_host,
    url_path,
)
from tests.llm.support import (
    WORDS,
    preserves_conflicting_columns,
    add_conflicting_columns,
)
from tests.support import collect_sorted_rows, table

LABELLED_URL_SCHEMA = "url STRING, label INT"
RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "net"),
]

# Each URL with its expected host, path, matched rule and verdict, given a model that allows all URLs.
CASES = [
    (
        "HTTP://WWW.Example.NET/en/Page?q=/x#y",
        "www.example.net",
        "/en/Page",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net?x/en/", "example.net", "", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("http://Ü@a.net:80/\n#", "Ü@a.net:80", "/\n", None, "allow"),
    ("a?b://c/d://e", "c", "/d://e", None, "allow"),
    ("x:///" + "long/" * 40_000, "", "/" + "long/" * 40_000, None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        parts = rng.sample(WORDS, 3)
        label = rng.randrange(2)
        if label:
            parts[rng.randrange(3)] += rng.choice(["casino", "pills"])
        yield "https://{}-{}.example.com/{}/".format(*parts), label


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    pages_df = table(
        spark,
        [(n, case[0], "stale") for n, case in enumerate(CASES)],
        "n INT, url STRING, host STRING",
    )
    classified_df = classify_urls(
        add_conflicting_columns(pages_df),
        fit_url_model(table(spark, [], LABELLED_URL_SCHEMA)),
        RULES,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            classified_df.select("n", "url", "host", "path", "rule", "verdict")
        )
    ] == CASES
    assert preserves_conflicting_columns(classified_df)
    assert (
        classify_urls(
            table(spark, [], LABELLED_URL_SCHEMA), UrlModel([0.0], 0.0)
        ).collect()
        == []
    )


def test_classifies_unseen_urls_without_python_udf_or_shuffle(spark):
    model = fit_url_model(
        table(
            spark,
            [*generate_labelled_urls(1, 600), (None, 1), ("http://a/", None)],
            LABELLED_URL_SCHEMA,
        )
    )
    classified_df = classify_urls(
        table(spark, generate_labelled_urls(2, 300), LABELLED_URL_SCHEMA).coalesce(1),
        model,
    )
    assert classified_df.filter("(verdict = 'block') = (label = 1)").count() >= 295
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "UDF", "Exchange")
    )


def test_scoring_expression_matches_logistic_regression(spark):
    ngrams_df = table(
        spark, generate_labelled_urls(3, 50), LABELLED_URL_SCHEMA
    ).withColumn("grams", url_ngrams(url_host("url"), url_path("url")))
    features_df = HashingTF(
        numFeatures=1000, inputCol="grams", outputCol="features"
    ).transform(ngrams_df)
    lr_model = LogisticRegression(regParam=0.1, maxIter=5).fit(features_df)
    classified_df = classify_urls(
        lr_model.transform(features_df),
        UrlModel(lr_model.coefficients.tolist(), lr_model.intercept),
    )
    assert all(
        row.block_score == pytest.approx(row.probability[1])
        for row in classified_df.collect()
    )
