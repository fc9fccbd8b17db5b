"""Randomised checks of the EMA walk and the record replay against plain Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickframe.operators import records
from tickframe.operators.smoothing import alpha, ema

T0 = dt.datetime(2031, 3, 3, 8)
SETTINGS = settings(max_examples=8, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))

series_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", None]),
        st.sampled_from(["E", "I"]),
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, width=32),
    ),
    min_size=1,
    max_size=60,
)


@SETTINGS
@given(rows=series_rows, parts=st.integers(1, 5), batch=st.sampled_from([1, 3, 10000]))
def test_ema_walk_matches_plain_python(spark, rows, parts, batch):
    data = [(k, s, p, T0 + dt.timedelta(minutes=i)) for i, (k, s, p) in enumerate(rows)]
    df = spark.createDataFrame(data, "id string, sectype string, last float, timestamp timestamp_ntz")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        got = {(r.id, r.sectype, r.timestamp): r.ema for r in ema(df.repartition(parts)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    a = alpha(38)
    state = {}
    for k, s, p, t in sorted(
        ((r[0], r[1], float(spark_float(r[2])), r[3]) for r in data), key=lambda r: r[3]
    ):
        e = p * a + state.get((k, s), 0.0) * (1 - a)
        state[(k, s)] = e
        assert got[(k, s, t)] == e


def spark_float(x: float) -> float:
    """The float32 value Spark stores for a Python float."""
    import struct

    return struct.unpack("f", struct.pack("f", x))[0]


keys = st.sampled_from(["k1", "k2", "k3", None])
text = st.sampled_from(["a", "b", "", None])
requests = st.lists(
    st.tuples(st.sampled_from(["insert", "patch", "delete"]), keys, text, text, text), min_size=1, max_size=25
)


@SETTINGS
@given(reqs=requests, block=st.sampled_from([2, 1 << 16]))
def test_replay_matches_plain_python(spark, reqs, block):
    from tests.test_records import brute_force

    # Invented records and requests for the test.
    books_rows = [("k1", "a", "b", None), ("k2", "b", "", "a")]
    books = spark.createDataFrame(books_rows, "_id string, title string, author string, synopsis string")
    change_rows = [(i * 3, op, k, t, a, s) for i, (op, k, t, a, s) in enumerate(reqs)]
    changes = spark.createDataFrame(
        change_rows, "seq bigint, op string, _id string, title string, author string, synopsis string"
    )
    gen = {
        r.seq: r.k
        for r in changes.select("seq", records.generated_key("seq", "log").alias("k")).collect()
    }
    want_table, want_out = brute_force(
        [dict(zip(["_id", "title", "author", "synopsis"], b)) for b in books_rows],
        [dict(zip(["seq", "op", "_id", "title", "author", "synopsis"], c)) for c in change_rows],
        gen.__getitem__,
    )
    replay = records.replay_changes(books, changes, block=block, log="log")
    got_out = {r.seq: (r.op, r["_id"], r.outcome, list(r.missing)) for r in replay.outcomes.collect()}
    assert got_out == want_out
    got_table = {r["_id"]: {f: r[f] for f in ("title", "author", "synopsis")} for r in replay.snapshot.collect()}
    assert got_table == want_table
