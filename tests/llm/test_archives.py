"""Archives give back every page, whole or one by one."""

import hashlib

import pytest
import zstandard

from ledgerflow.llm.archives import read_records, write_archives

SCHEMA = "page_id BIGINT, url STRING, html STRING, id STRING, first INT"


@pytest.fixture(scope="module")
def contents():
    """Made-up pages: null and empty ones, short and long copies, one that looks like headers."""
    out = {0: None, 1: "", 2: "short", 3: "short", 4: "WARC/1.1\r\nWARC-Type: revisit\r\n\r\nx" * 9,
           5: "ünï" * 400_000}
    return out | {i: f"<p>{i % 7}</p>" * 40 for i in range(10, 200)}


@pytest.fixture(scope="module")
def pages(spark, contents):
    rows = [(i, None if i % 5 else f"http://a.example/{i}\r\nX: y z", text, "x", 1)
            for i, text in contents.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("max_rows", [1_000, 0])
def test_every_page_comes_back(pages, contents, max_rows):
    """Whether the repeated contents fit a broadcast (``max_rows``) changes nothing."""
    index = write_archives(pages, frame_bytes=4_000, bundle_bytes=20_000, max_rows=max_rows)
    records = {r.page_id: r for r in read_records(index).collect()}
    assert records.keys() == contents.keys()
    first = {}
    for i in sorted(contents):
        payload, r = (contents[i] or "").encode(), records[i]
        same = first.setdefault(payload, i) if len(payload) >= 100 else i
        assert (r.record_type, r.refers_to) == (("response", None) if same == i
                                                else ("revisit", same))
        assert r.payload == (payload if same == i else None)
        assert (r.payload_bytes, r.payload_digest) == (
            len(payload), hashlib.sha256(payload).hexdigest())
        assert r.target == (None if i % 5 else f"http://a.example/{i}%0D%0AX:%20y%20z")


def test_single_records_and_plain_unpacking(pages, contents):
    index = write_archives(pages, frame_bytes=4_000, bundle_bytes=20_000)
    wanted = read_records(index.where("page_id in (4, 12)")).collect()
    assert {r.page_id: r.payload.decode() for r in wanted} == {i: contents[i] for i in (4, 12)}
    places = index.collect()
    assert len({p.bundle for p in places}) > 1 and max(p.frame for p in places) > 0
    for bundle in {p.bundle for p in places}:
        with open(bundle.removeprefix("file:"), "rb") as file:
            whole = zstandard.ZstdDecompressor().stream_reader(
                file, read_across_frames=True).read()
        assert whole.count(b"WARC-Record-ID") == sum(p.bundle == bundle for p in places)


def test_no_pages(spark):
    assert read_records(write_archives(spark.createDataFrame([], SCHEMA))).count() == 0
