"""Archives: exact round trips and damaged files."""

import pytest

from pricelens.llm import archives
from pricelens.sources.tables import Workspace


def test_round_trip(spark):
    rows = [(i, f"http://example.org/{i}?a b", f"<p>page {i % 40} é</p>" * (i % 40)) for i in range(300)]
    rows += [(300, None, None), (301, "x\r\ny", ""), (None, None, "only here"), (7, "again", rows[7][2])]
    path = Workspace(spark).path("archives")
    archives.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), path)
    found = archives.read_archives(spark, path).collect()
    assert len(found) == len(rows)
    payloads = {r.record_id: bytes(r.payload) for r in found if r.record_type == "response"}
    latest = {}
    for page_id, _, html in rows:
        latest[html or ""] = max(latest.get(html or "", -1), -1 if page_id is None else page_id)
    wanted = {}
    for page_id, _, html in rows:
        wanted[f"<urn:page:{'' if page_id is None else page_id}>"] = html or ""
    for r in found:
        html = wanted[r.record_id]
        assert r.payload_bytes == len(html.encode()) and r.payload_digest == archives.payload_digest(html.encode())
        assert payloads[r.refers_to or r.record_id].decode() == html
        assert (r.record_type == "response") == (r.record_id in (f"<urn:page:{latest[html]}>", "<urn:page:>"))


def test_no_pages(spark):
    path = Workspace(spark).path("archives")
    archives.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert archives.read_archives(spark, path).count() == 0


def test_damage_is_noticed():
    records = [archives.record(i, "http://example.org", b"text " * i, None, "2026-01-01T00:00:00Z") for i in range(600)]
    frames = list(archives.frames(iter(records)))
    assert len(frames) == 601
    archive = archives.EMPTY_FRAME.encode().join(frames)
    assert list(archives.read_records(archive)) == records
    with pytest.raises(Exception):
        list(archives.read_records(archive[:-9]))
    good = records[3]
    for bad in (good.replace(b"text text", b"text test", 1), good[:-1], good.replace(b"WARC-Date", b"WARC-Data")):
        with pytest.raises(ValueError):
            archives.parse(bad)
