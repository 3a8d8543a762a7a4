"""Archives and page verdicts on small pages."""

from __future__ import annotations

import base64
import hashlib
from datetime import UTC, datetime
from urllib.parse import urldefrag, urljoin

from pyspark.sql import functions as F

from farewise.llm.url_filter import SITE_RULES, judge_pages, link_targets, page_key
from farewise.llm.warc import read_archives, write_archives
from farewise.session import new_work_dir

NOW = datetime(2026, 3, 1, tzinfo=UTC)


def archived(spark, rows, **options):
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, payload int")
    folder = new_work_dir(spark, "test-archives")
    found = read_archives(write_archives(pages, folder, NOW, **options), folder).collect()
    return sorted(((r["id"], r["record_type"], r["refers_to"], r["payload"]) for r in found), key=repr), found


def test_equal_payloads_are_kept_once_and_read_back(spark):
    rows = [(1, "http://a/\r\nX: 1", "aé"), (2, "http://b", "aé"), (3, None, None), (4, "u", ""), (5, "v", "x"), (None, "w", "x"),
            (7, "y", "aé"), (7, "y", "aé"), (8, "z", "WARC/1.1\r\n\r\n"), (9, "big", "ab" * 3_000_000)]
    records, found = archived(spark, rows)
    full = "aé".encode()
    assert records == sorted([
        (1, "revisit", 7, None), (2, "revisit", 7, None), (3, "revisit", 4, None), (4, "response", None, b""),
        (5, "response", None, b"x"), (None, "response", None, b"x"), (7, "response", None, full), (7, "response", None, full),
        (8, "response", None, b"WARC/1.1\r\n\r\n"), (9, "response", None, b"ab" * 3_000_000)], key=repr)
    first = next(r for r in found if r["id"] == 1)
    assert (first["payload_bytes"], first["payload_digest"]) == (3, base64.b32encode(hashlib.sha1(full).digest()).decode())


def test_small_payloads_and_repeated_ids(spark):
    records, _ = archived(spark, [(1, "a", "xy"), (1, "a", "zz"), (2, "b", "xy"), (3, "c", "q"), (4, "d", "q")], least_bytes=2)
    assert records == sorted([(1, "revisit", 2, None), (1, "response", None, b"zz"), (2, "response", None, b"xy"),
                              (3, "response", None, b"q"), (4, "response", None, b"q")], key=repr)
    assert archived(spark, [])[0] == []


def canonical(url):
    return f'<html><head><link rel="canonical" href="{url}"></head>'


def test_aliases_share_verdicts(spark):
    rows = [
        (1, "http://a.example.org/x", canonical("http://bad.net/p")),  # blocked through its canonical address
        (4, "http://c.org/y", canonical("http://a.example.org/x")),
        (3, "https://c.org/z?q=1#f", "<META HTTP-EQUIV='Refresh' content='0; URL=/y'>"),
        (5, None, canonical("http://bad.net/")), (6, "nohost", None), (7, "HTTP://Q.net", None),
        (8, "http://example.net/en/1", None), (9, "http://x.example.com/de/1", None), (9, "http://a.b.net/", ""),
        (None, "http://d.org/e/f", canonical("g")), (12, "http://d.org/e/g", canonical("http://k.org/fr/1")),
        (13, "http://d.org/e/f#2", canonical("http://u.net/")),  # an alias is allowed by a rule
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    found = {(r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_pages(pages, rules).collect()}
    assert found == {
        (1, "a.example.org", "/x", None, "block"), (4, "c.org", "/y", None, "block"), (3, "c.org", "/z", None, "block"),
        (5, "", "", None, "allow"), (6, "", "", None, "allow"), (7, "q.net", "", None, "allow"),
        (8, "example.net", "/en/1", "example.net/en/", "allow"), (9, "x.example.com", "/de/1", "example.com/de/", "block"),
        (9, "a.b.net", "/", "net/", "block"), (None, "d.org", "/e/f", None, "allow"), (12, "d.org", "/e/g", None, "allow"),
        (13, "d.org", "/e/f", None, "allow")}
    assert judge_pages(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_pages(pages, rules.limit(0)).collect()} == {"allow"}


def test_links_resolve_by_the_standard_rules(spark):
    pages = ["http://a.org", "http://a.org/", "http://a.org/b/c/d?q=1", "http://a.org/b/c/"]
    links = ["x", "../x", "./x", "..", ".", "../../../../x?y=../z", "?q=2", "#top", "/", "/e/./f/../g", "//b.org/h", "http://b.org", "x/..", "a..b", "/e//f"]
    rows = spark.createDataFrame([(p, t, canonical(t), urldefrag(urljoin(p, t)).url) for p in pages for t in links],
                                 "url string, link string, html string, wanted string")
    found = rows.select("url", "link", page_key(link_targets(F.col("url"), F.col("html"))[0]).alias("found"),
                        page_key(F.col("wanted")).alias("wanted")).collect()
    assert [tuple(r) for r in found if r["found"] != r["wanted"]] == []
