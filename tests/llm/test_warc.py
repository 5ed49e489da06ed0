"""WARC archives: round trips, copies as revisits, and magic inside payloads. All pages are made up for the tests."""

import base64
import hashlib

import pytest

from ledgerlens.llm import warc

INNER = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 4\r\n\r\nA\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
PAGES = [
    (1, "http://a.example/ x", "<p>é</p>", "x"), (2, None, "<p>é</p>", "y"), (3, "u", None, None), (4, "u", "", None), (5, "u", "WARC/1.0", None),
    (6, "u", INNER, None), (7, "u", "a\r\n\r\nb " + INNER * 3, None), (8, "u", "x" * 300_000, None), (9, "u", INNER, None), (10, "u", "end\r\n\r\n", None),
]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string, value string")


@pytest.mark.parametrize("split", ["128m", "2k"])
def test_every_page_comes_back(spark, pages, tmp_path, split):
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        path = warc.write_warc(pages.repartition(3), str(tmp_path / "w"))
        got = {int(r["record_id"][10:-1]): r for r in warc.read_warc(spark, path).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(got) == [p[0] for p in PAGES]
    first = {}
    for page_id, _, html, _ in PAGES:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        row = got[page_id]
        assert row["payload_digest"] == digest
        if data in first:
            assert (row["record_type"], row["refers_to"], row["payload_bytes"]) == ("revisit", f"<urn:page:{first[data]}>", None)
        else:
            assert (row["record_type"], row["found_digest"], row["payload_bytes"]) == ("response", digest, len(data))
        first.setdefault(data, page_id)


def test_files_may_be_split_otherwise_when_read_again(spark, pages, tmp_path, monkeypatch):
    """As when executors join or leave between the two reads."""
    path = warc.write_warc(pages.coalesce(1), str(tmp_path / "w"))
    sizes = iter(["2k", "700b"])
    plain = warc.candidates

    def resplit(spark, path):
        spark.conf.set("spark.sql.files.maxPartitionBytes", next(sizes))
        found = plain(spark, path)
        found.schema, found._jdf.queryExecution().executedPlan()
        return found

    monkeypatch.setattr(warc, "candidates", resplit)
    try:
        got = warc.read_warc(spark, path).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert next(sizes, None) is None and len(got) == len(PAGES)
    assert all(r["found_digest"] == r["payload_digest"] for r in got if r["record_type"] == "response")


def test_short_payloads_stay_responses_and_no_pages_give_no_records(spark, pages, tmp_path):
    got = warc.read_warc(spark, warc.write_warc(pages, str(tmp_path / "w"), least_bytes=20)).where("record_type = 'revisit'").collect()
    assert [r["record_id"] for r in got] == ["<urn:page:9>"]
    assert warc.read_warc(spark, warc.write_warc(pages.limit(0), str(tmp_path / "e"))).count() == 0


def test_odd_rows_lose_no_later_pages(spark, tmp_path):
    rows = [(1, "u", "one"), (None, "u", "no id"), (2, "u", "two"), (None, "u", "two"), (3, "http://a.example/WARC/1.0?WARC/1.1", "three"), (4, "u", "four"), (5, "u", "two")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    got = warc.read_warc(spark, warc.write_warc(pages, str(tmp_path / "w"))).collect()
    name = lambda page_id: f"<urn:page:{'' if page_id is None else page_id}>"
    assert sorted((r["record_id"], r["payload_bytes"]) for r in got if r["record_type"] == "response") == sorted((name(p), len(html)) for p, _, html in rows[:-1])
    assert [(r["record_id"], r["refers_to"]) for r in got if r["record_type"] == "revisit"] == [(name(5), name(2))]
    assert {r["target_uri"] for r in got} == {"u", "http://a.example/%57ARC/1.0?%57ARC/1.1"}
