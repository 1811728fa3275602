from random import Random

import pytest

from revtide.llm.plain_sql import URL_VERDICTS
from revtide.llm.queries import url_verdicts
from revtide.llm.urls import digest_array
from revtide.llm.urls.digest_array import ABSENT, DigestArray
from revtide.llm.urls.filters import UrlFilter, judge_urls
from tests.llm.support import read_column, run_sql, write_table
from tests.support import assert_rows_equal, make_df, get_physical_plan

RULE_SCHEMA = "host string, path string, verdict string"

# Synthetic URLs.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://",
        "http://net/",
        "http://a.net",
        "http://a.net?x/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/A",
        "http://example.net/EN/",
        "http://badexample.net/en/",
    ),
    *(
        "http://example.net:80/",
        "http://internet/",
        "http://Ü.org/fr/#a?b",
        "http://..org/fr/\nx",
    ),
    *(
        "a?b=http://example.com/de/x://y.org/fr/",
        "http://free-bets.org/fr/",
        "http://free-bets.org/",
    ),
    *("http://alphabets.org/", "http://" + "a." * 50_000 + "net/" + "b" * 300_000),
]


def test_verdicts_match_reference_sql(spark, sample_source, tmp_path):
    urls = [*EDGE_CASE_URLS, *read_column(sample_source, "pages", "url")]
    source_dir = write_table(
        tmp_path, "pages", page_id=range(len(urls)), url=urls, html=urls
    )
    verdicts_df = url_verdicts(spark, source_dir)
    assert_rows_equal(verdicts_df, run_sql(URL_VERDICTS, source_dir, "pages"))
    assert "Exchange" not in get_physical_plan(
        verdicts_df
    ) and "html" not in get_physical_plan(verdicts_df)


@pytest.mark.parametrize("digest_bits", [64, 6])
def test_resolves_hash_collisions_by_comparing_keys(spark, monkeypatch, digest_bits):
    monkeypatch.setattr(digest_array, "WRITTEN_AT_ONCE_BYTES", 30_000)
    entries_df = spark.range(0, 8_000, 2).selectExpr(
        "concat('é', id) AS key", "1 + id % 100 AS code"
    )
    index = DigestArray.build(entries_df, digest_bits=digest_bits)
    probe_ids = Random(0).choices(range(8_000), k=2_000)
    expected = [ABSENT if n % 2 else 1 + n % 100 for n in probe_ids]
    assert index.probe([f"é{n}" for n in probe_ids]).tolist() == expected


def test_handles_tied_and_malformed_rules(spark):
    rules = [("a.b", "/", "allow"), ("b", "/cd", "block"), ("X.org", None, "block")]
    rules += [("c", "/", "allow"), ("c", "/", "block"), ("c", "/", "block")]
    rules += [(None, "/", "block"), ("d", "/", None), ("d", "no-slash", "block")]
    expected = [
        ("http://a.b/cd", "a.b/", "allow"),
        ("http://z.b/cde", "b/cd", "block"),
        ("http://x.org", "x.org", "block"),
        ("http://c/", "c/", "block"),
        ("http://d/", None, "allow"),
    ]
    verdicts_df = judge_urls(
        make_df(spark, "url string", expected),
        UrlFilter.build(make_df(spark, RULE_SCHEMA, rules)),
    )
    assert_rows_equal(verdicts_df.select("url", "rule", "verdict"), expected)


def test_empty_filter_allows_all_urls(spark):
    empty_filter = UrlFilter.build(make_df(spark, RULE_SCHEMA, []), blocked_words=())
    verdicts_df = judge_urls(
        make_df(spark, "url string", [("http://casino.net/",)]), empty_filter
    )
    assert_rows_equal(verdicts_df.select("rule", "verdict"), [(None, "allow")])


def test_rejects_oversized_index(spark):
    with pytest.raises(ValueError, match="limit"):
        UrlFilter.build(
            make_df(spark, RULE_SCHEMA, [("net", "/", "block")]), max_bytes=10
        )
