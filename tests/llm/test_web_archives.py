"""Archives of made-up pages: exact round trips, and equal payloads stored once."""

from __future__ import annotations

import gzip
import os
import pathlib

from pyspark.sql import functions as F

from tickframe.llm.web_archives import ID_PREFIX, payload_digest, read_archives, resolve_copies, write_archives

SCHEMA = "id long, uri string, payload binary, digest string"


def _archived(spark, folder, rows, **options):
    write_archives(resolve_copies(spark.createDataFrame(rows, SCHEMA).repartition(3), **options), folder)
    return read_archives(spark, folder, payload=True).collect()


def test_pages_come_back_whole_and_copies_are_stored_once(spark, tmp_path):
    tricky = b"WARC/1.1\r\nContent-Length: 5\r\n\r\n\r\n\r\nx\x00\xff"
    payloads = {1: b"same", 2: b"same", 3: b"same", 4: None, 5: b"", 6: tricky, 7: os.urandom(3_000_000), 8: tricky + b"\r\n\r\n"}
    rows = [(i, f"http://a.example/{i} \r\nWARC-Type: none" if i % 2 else None, p, "x") for i, p in payloads.items()]
    got = {int(r.record_id.removeprefix(ID_PREFIX)): r for r in _archived(spark, str(tmp_path / "a"), rows)}
    assert {i: bytes(r.payload) for i, r in got.items()} == {i: p or b"" for i, p in payloads.items()}
    assert all(r.payload_bytes == len(r.payload) and r.payload_digest == payload_digest(bytes(r.payload)) for r in got.values())
    revisits = {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"}
    assert revisits == {1: f"{ID_PREFIX}3", 2: f"{ID_PREFIX}3", 4: f"{ID_PREFIX}5"}
    assert got[2].target_uri is None and " " not in got[1].target_uri
    raw = b"".join(gzip.decompress(p.read_bytes()) for p in pathlib.Path(tmp_path, "a").glob("*.warc.gz"))
    assert raw.count(b"\r\n\r\nsame\r\n\r\n") == 1
    assert not list(pathlib.Path(tmp_path, "a").glob(".*"))


def test_small_payloads_can_stay_responses(spark, tmp_path):
    rows = [(1, "u", b"ab", None), (2, "u", b"ab", None), (3, "u", b"abcd", None), (4, "u", b"abcd", None), (None, "u", b"abcd", None)]
    got = _archived(spark, str(tmp_path / "a"), rows, min_bytes=3)
    assert sorted((r.record_id.removeprefix(ID_PREFIX), r.record_type) for r in got) == [("", "revisit"), ("1", "response"), ("2", "response"), ("3", "revisit"), ("4", "response")]


def test_archives_can_be_deduplicated_again(spark, tmp_path):
    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    _archived(spark, first, [(1, "u", b"one", None), (2, "u", b"two", None)])
    _archived(spark, first, [(3, "u", b"one", None)])
    old = read_archives(spark, first, payload=True)
    again = old.select(F.substr("record_id", F.lit(len(ID_PREFIX) + 1)).cast("long").alias("id"), F.col("target_uri").alias("uri"), "payload")
    write_archives(resolve_copies(again), second)
    assert sorted((r.record_id[-1], r.record_type) for r in read_archives(spark, second).collect()) == [("1", "revisit"), ("2", "response"), ("3", "response")]


def test_no_pages(spark, tmp_path):
    assert _archived(spark, str(tmp_path / "a"), []) == []
