"""Record changes against a brute-force, one-request-at-a-time replay."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest

from tickframe.operators import records
from tickframe.plans import record_jobs
from tickframe.workspace import checkpoint_root, staged

FIELDS = ("title", "author", "synopsis")


def brute_force(books: list[dict], changes: list[dict], gen_key):
    """Replay requests in seq order on a dict: the rules stated plainly."""
    table = {b["_id"]: {f: b[f] for f in FIELDS} for b in books}
    outcomes = {}
    for r in sorted(changes, key=lambda r: r["seq"]):
        op, key = r["op"], r["_id"]
        if op == "insert":
            missing = [f for f in FIELDS if r[f] is None]
            if missing:
                outcomes[r["seq"]] = (op, key, "invalid", missing)
                continue
            key = key if key is not None else gen_key(r["seq"])
            if key in table:
                outcomes[r["seq"]] = (op, key, "duplicate", [])
            else:
                table[key] = {f: r[f] for f in FIELDS}
                outcomes[r["seq"]] = (op, key, "inserted", [])
        elif op == "patch":
            if key is None or key not in table:
                outcomes[r["seq"]] = (op, key, "not_found", [])
                continue
            given = {f: r[f] for f in FIELDS if r[f] is not None}
            if all(table[key][f] == v for f, v in given.items()):
                outcomes[r["seq"]] = (op, key, "unchanged", [])
            else:
                table[key].update(given)
                outcomes[r["seq"]] = (op, key, "updated", [])
        elif op == "delete":
            if key is not None and key in table:
                del table[key]
                outcomes[r["seq"]] = (op, key, "deleted", [])
            else:
                outcomes[r["seq"]] = (op, key, "not_found", [])
    return table, outcomes


def _keys_of(changes_df, log="log"):
    df = changes_df.select("seq", records.generated_key("seq", log).alias("k"))
    return {r.seq: r.k for r in df.collect()}


def _check(spark, books_df, changes_df, block):
    books = [r.asDict() for r in books_df.collect()]
    changes = [r.asDict() for r in changes_df.collect()]
    keys = _keys_of(changes_df)
    want_table, want_out = brute_force(books, changes, keys.__getitem__)
    replay = records.replay_changes(books_df, changes_df, block=block, log="log")
    got_out = {
        r.seq: (r.op, r["_id"], r.outcome, list(r.missing)) for r in replay.outcomes.collect()
    }
    assert got_out == want_out
    got_table = {r["_id"]: {f: r[f] for f in FIELDS} for r in replay.snapshot.collect()}
    assert got_table == want_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("block", [4, 1 << 16])
def test_replay_matches_brute_force(spark, data_root, scale, block):
    folder = f"{data_root}/{scale}"
    _check(spark, record_jobs.books(spark, folder), record_jobs.changes(spark, folder), block)


@pytest.mark.parametrize("op", ["insert", "patch", "delete"])
def test_single_op_replays(spark, data_root, op):
    folder = f"{data_root}/odd"
    _check(spark, record_jobs.books(spark, folder), record_jobs.changes(spark, folder, op), 1 << 16)


def _changes(spark, rows):
    t = dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(seq, op, k, ti, au, sy, t) for seq, op, k, ti, au, sy in rows],
        "seq bigint, op string, _id string, title string, author string, synopsis string, requested_at timestamp",
    )


def test_documented_cases(spark):
    # Invented records and requests for the test.
    books = spark.createDataFrame(
        [("k1", "T1", "A1", "S1"), ("k2", "T2", "A2", "S2"), ("k5", "T5", None, "")],
        "_id string, title string, author string, synopsis string",
    )
    changes = _changes(
        spark,
        [
            (1, "insert", "k3", "T3", "A3", "S3"),
            (2, "insert", None, "T4", "A4", "S4"),
            (3, "insert", "k7", None, "A", None),
            (4, "insert", "k1", "X", "X", "X"),
            (5, "patch", "k1", "New", None, None),
            (6, "patch", "k1", "New", None, None),
            (7, "patch", "k1", None, None, None),
            (8, "patch", "k9", "New", None, None),
            (9, "delete", "k2", None, None, None),
            (10, "delete", "k9", None, None, None),
            (11, "delete", "k2", None, None, None),
            (12, "insert", "k2", "T2b", "A2b", "S2b"),
            (13, "patch", "k5", None, "A5", None),
            (14, "patch", None, "T", None, None),
            (15, "insert", "K1", "", " ", "x"),
        ],
    )
    replay = records.replay_changes(books, changes)
    out = {r.seq: (r["_id"], r.outcome, list(r.missing)) for r in replay.outcomes.collect()}
    gen = out[2][0]
    assert out == {
        1: ("k3", "inserted", []),
        2: (gen, "inserted", []),
        3: ("k7", "invalid", ["title", "synopsis"]),
        4: ("k1", "duplicate", []),
        5: ("k1", "updated", []),
        6: ("k1", "unchanged", []),
        7: ("k1", "unchanged", []),
        8: ("k9", "not_found", []),
        9: ("k2", "deleted", []),
        10: ("k9", "not_found", []),
        11: ("k2", "not_found", []),
        12: ("k2", "inserted", []),
        13: ("k5", "updated", []),
        14: (None, "not_found", []),
        15: ("K1", "inserted", []),
    }
    snap = {r["_id"]: (r.title, r.author, r.synopsis) for r in replay.snapshot.collect()}
    assert snap == {
        "k1": ("New", "A1", "S1"),
        "k2": ("T2b", "A2b", "S2b"),
        "k3": ("T3", "A3", "S3"),
        gen: ("T4", "A4", "S4"),
        "k5": ("T5", "A5", ""),
        "K1": ("", " ", "x"),
    }
    assert gen not in {"k1", "k2", "k3", "k5", "K1"} and len(gen) == 36


def test_lookup_and_validate(spark):
    # Invented records and requests for the test.
    books = spark.createDataFrame(
        [("k1", "T1", "A1", "S1"), ("k2", "T2", "A2", "S2")], "_id string, title string, author string, synopsis string"
    )
    changes = _changes(spark, [(1, "patch", "k1", None, None, None), (2, "delete", "k1", None, None, None),
                               (3, "insert", None, "", None, "s"), (4, "delete", "k9", None, None, None)])
    assert [r["_id"] for r in records.lookup_records(books, changes).collect()] == ["k1"]
    v = {r.seq: (list(r.missing), r.valid) for r in records.validate_records(changes).collect()}
    assert v[3] == (["author"], False)


def test_records_json_keeps_text(spark):
    import json

    # Invented record for the test.
    books = spark.createDataFrame([("k1", " Étoile ", None, "ñ")], "_id string, title string, author string, synopsis string")
    (row,) = records.records_json(books).collect()
    assert json.loads(row.json) == {"_id": "k1", "title": " Étoile ", "synopsis": "ñ"}


def test_a_record_sent_again_in_another_log_is_added_and_a_rerun_adds_nothing(spark):
    # An invented record without a key, in two logs made at different times, and named ones.
    table = spark.createDataFrame([], "_id string, title string, author string, synopsis string")
    columns = "seq long, op string, _id string, title string, author string, synopsis string, requested_at timestamp"
    logs = [[(1, "insert", None, "Title", "Someone", "Text", dt.datetime(2031, 1, day))] for day in (1, 2)]
    expected = [(0, None, 1), (1, None, 2), (0, None, 2), (0, "a", 3), (0, "b", 4), (0, "b", 4)]
    for which, name, records_then in expected:
        replay = records.replay_changes(table, spark.createDataFrame(logs[which], columns), log=name)
        table = spark.createDataFrame(replay.snapshot.collect(), replay.snapshot.schema)
        assert table.select("_id").distinct().count() == table.count() == records_then


@pytest.mark.parametrize("block", [4, 1 << 16])
def test_history_shows_the_collection_after_any_request(spark, data_root, block):
    books_df, changes_df = (f(spark, f"{data_root}/odd") for f in (record_jobs.books, record_jobs.changes))
    books, changes = ([r.asDict() for r in df.collect()] for df in (books_df, changes_df))
    keys = _keys_of(changes_df)
    effects = staged(records.replay_changes(books_df, changes_df, log="log").effects, "history_test")
    history = records.record_history(books_df, effects, block=block).collect()
    seqs = sorted(c["seq"] for c in changes)
    for s in (seqs[0] - 1, seqs[len(seqs) // 3], seqs[len(seqs) // 2], seqs[-1]):
        want, _ = brute_force(books, [c for c in changes if c["seq"] <= s], keys.__getitem__)
        then = [r for r in history if (r.from_seq is None or r.from_seq <= s) and (r.to_seq is None or r.to_seq > s)]
        assert len(then) == len(want)
        assert {r["_id"]: {f: r[f] for f in FIELDS} for r in then} == want
    versions: dict[str, list[int]] = {}
    for r in sorted(history, key=lambda r: r.from_seq or 0):
        versions.setdefault(r["_id"], []).append(r.version)
    assert all(v == list(range(1, len(v) + 1)) for v in versions.values())


@pytest.mark.parametrize("op", ["insert", "patch", "delete"])
def test_each_job_writes_the_new_collection(spark, data_root, op):
    folder, written = f"{data_root}/odd", pathlib.Path(checkpoint_root(spark).removeprefix("file:")) / "tickframe" / f"{op}_records"
    before = set(written.glob("*"))
    getattr(record_jobs, f"{op}_records")(spark, folder)
    new = [p for p in set(written.glob("*")) - before if not (p / "staged").exists()]
    (snapshot,) = {p.parent for p in new[0].rglob("*.parquet")}
    changes_df = record_jobs.changes(spark, folder, op)
    want, _ = brute_force([r.asDict() for r in record_jobs.books(spark, folder).collect()], [r.asDict() for r in changes_df.collect()], _keys_of(changes_df, records.log_fingerprint(changes_df)).__getitem__)
    assert len(new) == 1
    assert {r["_id"]: {f: r[f] for f in FIELDS} for r in spark.read.parquet(str(snapshot)).collect()} == want


def test_invalid_requests_go_to_a_table_of_rejects(spark, data_root):
    folder, written = f"{data_root}/odd", pathlib.Path(checkpoint_root(spark).removeprefix("file:")) / "tickframe" / "validate_records"
    before = set(written.glob("*"))
    labels = {r.seq: list(r.missing) for r in record_jobs.validate_records(spark, folder).collect() if not r.valid}
    (new,) = set(written.glob("*")) - before
    assert labels and {r.seq: list(r.missing) for r in spark.read.parquet(f"{new}/rejects").collect()} == labels
