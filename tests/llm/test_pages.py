"""Archives and URL rules on small tables that the tests make up."""

from __future__ import annotations

import gzip
import hashlib
import itertools

from pyspark.sql import functions as F

from starforge.llm import url_rules, warc


def test_archives_give_back_payloads_and_store_copies_once(spark, tmp_path):
    long = "<p>é " * 500
    pages = [(1, "http://a.org/x y", long), (2, None, long), (3, "http://b.org", long), (4, "http://c.org", "short"), (5, "u", "short"),
             (6, "u", None), (7, "u", "z" * 3_000_000)]
    warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), f"file://{tmp_path}/w")
    read = spark.read.format("warc").load(f"file://{tmp_path}/w")
    found = {r.record_id: r for r in read.collect()}
    assert len(found) == len(pages)
    for key, _, html in pages:
        record, payload = found[f"urn:page:{key}"], (html or "").encode()
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (record.record_type, record.refers_to) == (("revisit", "urn:page:3") if key < 3 else ("response", None))
        assert record.record_type == "revisit" or record.payload == payload
    revisits = read.where("record_type = 'revisit'")
    assert sorted(r.record_id for r in revisits.collect()) == ["urn:page:1", "urn:page:2"]
    unread = spark.read.format("warc").option("payload", "false").load(f"file://{tmp_path}/w")
    assert unread.where(F.col("payload").isNotNull()).count() == 0


def test_no_pages_make_an_empty_archive(spark, tmp_path):
    warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"file://{tmp_path}/w")
    assert spark.read.format("warc").load(f"file://{tmp_path}/w").count() == 0


def test_appended_archives_are_read_with_those_before(spark, tmp_path):
    for key in (1, 2):
        warc.archive_pages(spark.createDataFrame([(key, "u", f"page {key}", key)], "page_id long, url string, html string, payload int"),
                           f"file://{tmp_path}/w")
    read = spark.read.format("warc").load(f"file://{tmp_path}/w")
    assert sorted(r.payload for r in read.collect()) == [b"page 1", b"page 2"]
    assert read.where("record_id = 'urn:page:2'").count() == 1
    assert sorted(gzip.decompress(f.read_bytes()).split(b"\r\n")[-3] for f in (tmp_path / "w").glob("*.warc.gz")) == [b"page 1", b"page 2"]


def test_archives_of_other_writers_are_read(spark, tmp_path):
    record = lambda kind, key, content: (f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:{key}>\r\nWARC-Target-URI:\r\n http://a.org/{key}\r\n"
                                         f"Content-Length: {len(content)}\r\n\r\n").encode() + content + b"\r\n\r\n"
    records = [record("warcinfo", 0, b""), record("response", 1, b"HTTP/1.1 200 OK\r\n\r\n<p>one"), record("response", 2, b"WARC/1.0\r\n" * 300_000)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "empty.warc").write_bytes(b"")
    (tmp_path / "notes.txt").write_bytes(b"no archive")
    read = spark.read.format("warc").load(f"file://{tmp_path}")
    found = [(r.record_type, r.record_id, r.target_uri, r.payload_bytes, len(r.payload)) for r in read.collect()]
    assert sorted(found) == sorted([("warcinfo", "urn:0", "http://a.org/0", 0, 0), ("response", "urn:1", "http://a.org/1", 25, 25),
                                    ("response", "urn:2", "http://a.org/2", 3_000_000, 3_000_000)] * 3)
    assert [bytes(r.payload[-6:]) for r in read.where("record_id = 'urn:1'").collect()] == [b"<p>one"] * 3


def test_longest_curated_rule_wins_and_mined_rules_fill_in(spark):
    labelled = [(f"http://bets{k}.test/win/{k}", True) for k in range(30)] + [(f"http://news{k}.test/a/{k}", False) for k in range(60)]
    mined = url_rules.mine_rules(spark.createDataFrame([*labelled, (None, True), ("x", None)], "url string, blocked boolean"))
    urls = ["http://A.example.NET/en/1", "http://x.net/", "http://x.net", "http://notnet/", "http://bets99.test/win/7?x=1", "http://news1.test/b",
            None, "no host", ""]
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)], "page_id long, url string, rule int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in
             url_rules.judge_urls(pages, {"net/": "block", "example.net/en/": "allow"}, mined).collect()}
    assert found == {0: ("a.example.net", "/en/1", "example.net/en/", "allow"), 1: ("x.net", "/", "net/", "block"),
                     2: ("x.net", "", None, "allow"), 3: ("notnet", "/", None, "allow"), 4: ("bets99.test", "/win/7", None, "block"),
                     5: ("news1.test", "/b", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow")}


def test_long_urls_and_rare_hosts_leave_no_rule_out(spark):
    long = "http://long.test/" + "/".join("abcdefghijkl")
    labelled = ([(long, True)] * 30 + [(f"http://weaker.test/{k}", k % 10 > 0) for k in range(40)] + [(f"http://rare.test/{k}", True) for k in range(12)]
                + [(f"http://plain{k}.example/{k}", False) for k in range(8000)])
    mined = url_rules.mine_rules(spark.createDataFrame(labelled, "url string, blocked boolean"))
    rules = {tokens for r in mined.collect() for tokens in itertools.product(*r.parts)}
    assert {("host=weaker",), ("host=rare",), ("host=long",), ("path=a",)} <= rules and max(map(len, rules)) == 1


def test_long_repeated_urls_are_mined_soon(spark):
    long = "http://long.test/" + "/".join(f"{chr(97 + k)}x" for k in range(26)) + "?a=1&b=2&c=3"
    labelled = [(long, True)] * 40 + [(f"http://long.test/plain/{k}", False) for k in range(200)]
    mined = url_rules.mine_rules(spark.createDataFrame(labelled, "url string, blocked boolean"))
    assert [len(r.parts) for r in mined.collect()] == [1] and len(mined.first().parts[0]) == 29
    pages = spark.createDataFrame([(1, "http://new.test/cx"), (2, "http://long.test/plain/7"), (2, "http://long.test/plain/7")], "page_id long, url string")
    assert sorted((r.page_id, r.verdict) for r in url_rules.judge_urls(pages, {}, mined).collect()) == [(1, "block"), (2, "allow"), (2, "allow")]


def test_two_tokens_together_make_a_rule(spark):
    labelled = ([("http://a.test/win", True)] * 20 + [("http://a.test/news", False)] * 40 + [("http://b.test/win", False)] * 40)
    mined = url_rules.mine_rules(spark.createDataFrame(labelled, "url string, blocked boolean"))
    assert [r.parts for r in mined.collect()] == [[["host=a"], ["path=win"]]]
    pages = spark.createDataFrame([(k, f"http://{u}") for k, u in enumerate(["a.test/win/1", "a.test/x", "b.test/win"])], "page_id long, url string")
    assert [r.verdict for r in url_rules.judge_urls(pages, {}, mined).orderBy("page_id").collect()] == ["block", "allow", "allow"]


def test_no_labels_mine_no_rules(spark):
    mined = url_rules.mine_rules(spark.createDataFrame([], "url string, blocked boolean"))
    pages = spark.createDataFrame([(1, "http://a.test/")], "page_id long, url string")
    assert mined.count() == 0 and url_rules.judge_urls(pages, {}, mined).first().verdict == "allow"
    assert url_rules.judge_urls(pages.limit(0), {}, mined).count() == 0
