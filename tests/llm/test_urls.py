"""Tests for URL rules and host reputation. All hosts are fictional."""

import re

from pyspark.sql import functions as F

from bridgelens.llm import queries
from bridgelens.llm.urls import SPAM_TERMS, is_junk, classify_urls
from tests.builders import create_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_records, tuples

LONG_PATH = "/fr/" + "x" * 500_000
URL_CASES = {
    "http://A.Example.NET/en/X?q#f": (
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?to=/en/": ("example.net", "", None, "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "x://É.example.com/de/y://z": (
        "É.example.com",
        "/de/y://z",
        "example.com/de/",
        "block",
    ),
    f"://a.org{LONG_PATH}": ("a.org", LONG_PATH, "org/fr/", "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def apply_url_rules(spark, rows, rules=()):
    pages_df = with_conflicting_columns(
        create_df(spark, {"page_id": "bigint", "url": "string", "bad": "boolean"}, rows)
    )
    return classify_urls(pages_df, F.col("bad"), rules)


def test_longest_matching_rule_takes_precedence(spark):
    rows = [(page_id, url, None) for page_id, url in enumerate(URL_CASES)] + [
        (None, None, None)
    ] * 2
    actual = tuples(apply_url_rules(spark, rows, queries.URL_RULES))
    assert [row[1:5] for row in actual] == [
        *URL_CASES.values(),
        URL_CASES[None],
        URL_CASES[None],
    ]


def test_reputation_combines_host_and_domain_labels(spark, nothing_is_small):
    host_labels = {f"h{i}.good.co.uk": [False] * 19 + [True] for i in range(12)}
    host_labels |= {f"h{i}.spam.co.uk": [True] * 19 + [False] for i in range(6)}
    host_labels |= {
        "hacked.good.co.uk": [True] * 60,
        "user@hacked.good.co.uk.:80": [None],
        "unlucky.good.co.uk": [True],
        "new.spam.co.uk": [None],
        "honest.spam.co.uk": [False] * 60,
        "stranger.co.uk": [None],
        "10.0.0.1": [None],
    }
    rows = [
        (None, f"https://{host}/", is_bad)
        for host, labels in host_labels.items()
        for is_bad in labels
    ]
    by_host = {
        row["host"]: row for row in collect_records(apply_url_rules(spark, rows))
    }
    blocked = {host for host, row in by_host.items() if row["verdict"] == "block"}
    spam_hosts = {f"h{i}.spam.co.uk" for i in range(6)}
    assert blocked == {*spam_hosts, "hacked.good.co.uk", "user@hacked.good.co.uk.:80"}
    assert (
        by_host["new.spam.co.uk"]["bad_share"]
        > 0.5
        > by_host["stranger.co.uk"]["bad_share"]
    )
    assert all(
        0 <= row["bad_share_bound"] < row["bad_share"] < 1 for row in by_host.values()
    )


def test_blocks_new_host_in_all_spam_domain(spark):
    rows = [
        (None, f"http://h{i % 5}.{domain}.com/", domain == "spam")
        for domain in ("spam", "good", "fine")
        for i in range(50)
    ]
    rows += [(1, "http://new.spam.com/", None), (2, "http://new.good.com/", None)]
    assert tuples(apply_url_rules(spark, rows), "page_id", "verdict")[:2] == [
        (1, "block"),
        (2, "allow"),
    ]


def test_reputation_blocks_only_spam_hosts_in_sample(spark, large_sample_dir):
    verdicts = collect_records(queries.url_verdicts(spark, large_sample_dir))
    blocked = {
        row["host"] for row in verdicts if row["verdict"] == "block" and not row["rule"]
    }
    assert blocked and all(
        set(re.split("[.-]", host)) & set(SPAM_TERMS) for host in blocked
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_url_rules(spark, []).isEmpty()


def test_junk_detection_uses_visible_text(spark):
    expected = {
        "<script>$$$ ### </p></script><p>Plain words</p>": False,
        "<p>a### b$$$</p>": True,
        "<p>Best Casino!</p>": True,
        "<a href=casino>Adulthood</a>": False,
        "<style>words</style><br>": True,
        "<" * 100_000: True,
        None: None,
    }
    pages_df = create_df(spark, {"html": "string"}, [(html,) for html in expected])
    assert dict(tuples(pages_df.select("html", is_junk(F.col("html"))))) == expected
