import pytest

from salesvec.llm import url_filter
from salesvec.llm.url_filter import judge_urls

ENTRIES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("Example.org", "block"),
    ("example.org/open/fi", "allow"),
    ("example.org/open/", "block"),
    ("both.net/", "block"),
    ("both.net/", "allow"),
    (None, "block"),
]
URLS = [
    ("http://a.example.com/en/1", "a.example.com", "/en/1", "example.com/en/", "block"),
    ("http://WWW.Example.com/en/1?q=/x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://m.www.example.com/EN/1#/en/", "m.www.example.com", "/EN/1", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://com?x", "com", "", None, "block"),
    ("http://notexample.org/", "notexample.org", "/", None, "block"),
    ("http://example.org", "example.org", "", "example.org", "block"),
    ("http://example.org/open/files/1", "example.org", "/open/files/1", "example.org/open/fi", "allow"),
    ("http://example.org/open/f", "example.org", "/open/f", "example.org/open/", "block"),
    ("x://both.net/://y", "both.net", "/://y", "both.net/", "allow"),
    ("no scheme/at all", "", "", None, "block"),
    ("", "", "", None, "block"),
    (None, "", "", None, "block"),
]


@pytest.mark.parametrize("entries_per_pass", [200_000, 3])
def test_longest_entry_decides(spark, monkeypatch, entries_per_pass):
    monkeypatch.setattr(url_filter, "ENTRIES_PER_PASS", entries_per_pass)
    pages = spark.createDataFrame([(i, u[0], "own") for i, u in enumerate(URLS)] * 2, "page_id long, url string, rule string")
    judged = judge_urls(pages, spark.createDataFrame(ENTRIES, "entry string, verdict string"), default="block")
    got = sorted(tuple(r) for r in judged.select("page_id", "host", "path", "verdict").collect())
    assert got == sorted([(i, u[1], u[2], u[4]) for i, u in enumerate(URLS)] * 2)
    rules = {r["page_id"]: r["rule"] for r in judged.collect()}
    assert rules == {i: u[3] for i, u in enumerate(URLS)}


def test_longest_of_all_fitting_entries(spark):
    hosts, paths = ["", "b", "a.b", "c.b"], ["", "/", "/x", "/x/", "/x/y", "/xz"]
    entries = [(h + p, "allow") for h in hosts for p in paths if h or p][::2]
    urls = [f"http://{h}{p}" for h in ["b", "a.b", "d.a.b", "z"] for p in ["", "/", "/x", "/x/yy/", "/xzz", "/q"]]
    judged = judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), spark.createDataFrame(entries, "entry string, verdict string"))
    for row in judged.collect():
        fitting = []
        for entry, _ in entries:
            host, slash, path = entry.partition("/")
            if (not host or ("." + row["host"]).endswith("." + host)) and row["path"].startswith(slash + path):
                fitting.append((len(host.split(".")) if host else 0, len(slash + path), entry))
        assert row["rule"] == (max(fitting)[2] if fitting else None), row


def test_empty_tables(spark):
    pages = spark.createDataFrame([("http://a/",)], "url string")
    none = spark.createDataFrame([], "entry string, verdict string")
    assert [tuple(r) for r in judge_urls(pages, none).collect()] == [("http://a/", "a", "/", None, "allow")]
    assert judge_urls(pages.limit(0), none).count() == 0
