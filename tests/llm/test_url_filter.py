"""Tests for URL filtering. All URLs are synthetic."""

import duckdb
import pytest
from pyspark.sql import functions as F

from spindlecast.llm import queries
from spindlecast.llm.url_filter import Rule, TreeSettings, classify_urls, spam_label
from spindlecast.sources.tables import table_path
from tests.llm.samples import uses_python_workers, with_conflicting_columns


def make_pages_df(spark, labelled_urls):
    rows = [
        (page_id, url, is_bad) for page_id, (url, is_bad) in enumerate(labelled_urls)
    ]
    return spark.createDataFrame(rows, "page_id long, url string, bad boolean")


def test_parses_edge_case_urls_and_matches_rules(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://A.Example.ORG/es/X?q=/#f": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://bare.org?x=/a": ("bare.org", "", None, "allow"),
        "://com/de/#://b/": ("com", "/de/", "com/de/", "block"),
        "x://É.com:80/de/\n": ("É.com:80", "/de/\n", None, "allow"),
        "x://deep.net" + "/a" * 5000: ("deep.net", "/a" * 5000, None, "allow"),
    }
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [(url, None) for url in cases])
    )
    classified_df = classify_urls(
        pages_df.union(pages_df),
        queries.URL_RULES,
        F.col("bad"),
        TreeSettings(levels=2),
    )
    actual = [row[1:5] for row in sorted(classified_df.collect())]
    assert actual[::2] == actual[1::2] == list(cases.values())


def test_similar_branches_merge_and_spam_templates_are_blocked(spark):
    urls = [
        *(
            (f"x://a.net/{lang}/news/{n}", False)
            for lang in ("en", "de")
            for n in range(30)
        ),
        *(
            (f"x://a.net/tag/{'xyz'[n % 3] * (n + 1)}/page-{n}", n > 0)
            for n in range(30)
        ),
        *((f"x://b.net/tag/{n}", False) for n in range(30)),
        ("x://c.net/once", True),
        ("x://a.net/tag/unseen/page-999", None),
        ("x://a.net/fr/news/999", None),
        ("x://b.net/tag/999", None),
        ("x://a.net/tag/ruled/page-1", None),
    ]
    rules = [Rule("allow", "a.net", "/tag/ruled")]
    rows = sorted(
        classify_urls(make_pages_df(spark, urls), rules, F.col("bad")).collect()
    )
    assert [(row.template, row.verdict) for row in rows[-5:]] == [
        ("c.net/once", "allow"),
        ("a.net/tag/*/page-{n}", "block"),
        ("a.net/*/news/{n}", "allow"),
        ("b.net/tag/{n}", "allow"),
        ("a.net/tag/*/page-{n}", "allow"),
    ]
    # The page matched by the allow rule counts as an additional non-spam label.
    host_spam_rate = (29 + 2 * 31 / 124) / (91 + 2)
    assert rows[-4].purity == pytest.approx((29 + 2 * host_spam_rate) / (31 + 2))


def test_empty_input_produces_no_verdicts(spark):
    assert classify_urls(make_pages_df(spark, []), [], spam_label()).collect() == []


def test_query_rule_verdicts_match_reference_sql(spark, large_fleet):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW pages AS FROM '{table_path(large_fleet, 'pages')}'")
    classified_df = queries.url_verdicts(spark, large_fleet)
    rows = sorted(classified_df.collect())
    rule_verdicts = [(*row[:4], row.rule and row.verdict) for row in rows]
    assert rule_verdicts == sorted(
        connection.sql(queries.URL_RULE_VERDICTS_SQL).fetchall()
    )
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}
    assert not uses_python_workers(classified_df)
