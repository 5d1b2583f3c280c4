"""All URLs in this module are synthetic test data."""

import random

from cartsignal.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    fit_url_model,
    classify_urls,
)
from tests.llm.support import generate_text
from tests.support import (
    collect_dicts,
    frame,
    sort_rows,
    get_physical_plan,
    collect_sorted_tuples,
)

RULES = [
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.net", "/en/"),
]
LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/" + "é" * 100_000
    cases = [
        (
            "http://WWW.Example.NET/en/A?x=/de/#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        (f"x://net{long_path}", "net", long_path, "net/", BLOCK),
        ("http://example.net?to=http://a.net/", "example.net", "", None, ALLOW),
        ("http://É.internet/a\nb#c", "É.internet", "/a\nb", None, ALLOW),
        ("example.net/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        *[(None, "", "", None, ALLOW)] * 2,
    ]
    pages_df = frame(
        spark, "url string, verdict int, host int", [(case[0], 1, 2) for case in cases]
    )
    classified_df = classify_urls(pages_df.repartition(2), RULES, UrlModel(0.0))
    assert collect_sorted_tuples(
        classified_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(cases)
    assert "Python" not in get_physical_plan(classified_df)


def test_model_learns_separate_host_and_path_features(spark):
    rng = random.Random(5)

    def generate_example():
        host = rng.choice(["casino", "news", "wiki"])
        path = rng.choice(["casino", "article", "freepills"])
        noise = generate_text(rng, "ka lo mi su te", 2).split()
        return (
            f"https://{noise[0]}{host}.example.com/{path}/{noise[1]}",
            host == "casino" or path == "freepills",
        )

    train_rows, test_rows = (
        [generate_example() for _ in range(size)] for size in (600, 200)
    )
    model = fit_url_model(
        frame(spark, LABELLED_URLS_SCHEMA, [*train_rows, (None, False), ("x", None)]),
        max_examples=500,
    )
    rows = collect_dicts(
        classify_urls(frame(spark, LABELLED_URLS_SCHEMA, test_rows), [], model)
    )
    assert sum(
        (row["verdict"] == BLOCK) == row["blocked"] for row in rows
    ) >= 0.98 * len(test_rows)


def test_model_falls_back_to_prior_for_single_class_or_empty_input(spark):
    pages_df = frame(spark, LABELLED_URLS_SCHEMA, [("http://a.example.com/", True)])
    assert collect_sorted_tuples(
        classify_urls(pages_df, [], fit_url_model(pages_df)), "verdict"
    ) == [(BLOCK,)]
    assert fit_url_model(pages_df.limit(0)) == UrlModel(0.0)
    assert (
        collect_sorted_tuples(classify_urls(pages_df.limit(0), RULES, UrlModel(0.0)))
        == []
    )
