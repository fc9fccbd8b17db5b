"""Tick cleaning, bars and the EMA on small invented feeds with known answers."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickframe.functions.ticks import cast_price, event_time, parse_trading_date, time_bucket_start
from tickframe.operators import cleaning
from tickframe.operators.bars import last_per_bucket
from tickframe.operators.smoothing import alpha, ema
from tickframe.plans.tick_jobs import ema_pipeline
from tickframe.sources.tick_csv import scan_tick_csv

# An invented tick file: capitalised header with spaces, extra columns, comments.
GOLDEN_CSV = """# invented tick file
ID,SecType,Ask,Ask volume,Last,Trading time,Trading date
# a comment after the header
AAA.FR,E,,,10,09:00:01.000,08-11-2021
AAA.FR,E,,,78,09:05:00.000,08-11-2021
AAA.FR,E,,,39,09:04:59.999,08-11-2021
AAA.FR,E,,,19.5,09:31:00.000,08-11-2021
AAA.FR,E,,,0,09:00:00.000,09-11-2021
AAA.FR,I,,,195,09:01:00.000,08-11-2021
BBB.NL,E,,,5.12,09:44:05.771,08-11-2021
BBB.NL,E,5.2,100,,09:44:30.000,08-11-2021
BBB.NL,E,,,6,,08-11-2021
BBB.NL,E,,,7,09:44:50.000,
,E,,,39,09:00:00.000,08-11-2021
"""

# Invented malformed rows: only the last two survive, tied on time.
MALFORMED_CSV = """ID,SecType,Last,Trading time,Trading date
CCC.FR,E,abc,09:00:00.000,08-11-2021
CCC.FR,E,NaN,09:05:00.000,08-11-2021
CCC.FR,E,1e50,09:10:00.000,08-11-2021
CCC.FR,E,1,09:15:00.000,31-02-2021
CCC.FR,E,1,09:20:00.000,8-11-2021
CCC.FR,E,1,25:00:00.000,08-11-2021
CCC.FR,E,1," ",08-11-2021
CCC.FR,E,78,09:30:00.000,08-11-2021
CCC.FR,E,39,09:30:00.000,08-11-2021
"""


def _write(scratch, name, text):
    path = f"{scratch}/{name}"
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def _ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S.%f")


def test_golden_feed(spark, scratch):
    raw = scan_tick_csv(spark, _write(scratch, "golden.csv", GOLDEN_CSV))
    assert raw.columns == ["id", "sectype", "ask", "ask_volume", "last", "trading_time", "trading_date"]
    assert cleaning.clean_ticks(raw).count() == 8
    assert cleaning.timed_ticks(raw).count() == 8
    got = {(r.id, r.sectype, r.timestamp): (r.last, r.ema) for r in ema_pipeline(raw).collect()}
    want = {
        (None, "E", _ts("2021-11-08 09:00:00.000")): (39.0, 2.0),
        ("AAA.FR", "E", _ts("2021-11-08 09:04:59.999")): (39.0, 2.0),
        ("AAA.FR", "E", _ts("2021-11-08 09:05:00.000")): (78.0, 230 / 39),
        ("AAA.FR", "E", _ts("2021-11-08 09:31:00.000")): (19.5, 10031 / 1521),
        ("AAA.FR", "E", _ts("2021-11-09 09:00:00.000")): (0.0, 371147 / 59319),
        ("AAA.FR", "I", _ts("2021-11-08 09:01:00.000")): (195.0, 10.0),
        ("BBB.NL", "E", _ts("2021-11-08 09:44:05.771")): (5.119999885559082, 0.26256409669533753),
    }
    assert got.keys() == want.keys()
    for k, (last, e) in want.items():
        assert got[k][0] == pytest.approx(last, rel=0, abs=0)
        assert got[k][1] == pytest.approx(e, rel=1e-14)


def test_malformed_feed(spark, scratch):
    raw = scan_tick_csv(spark, _write(scratch, "bad.csv", MALFORMED_CSV))
    rows = ema_pipeline(raw).collect()
    assert [(r.last, r.ema, r.timestamp) for r in rows] == [(78.0, 4.0, _ts("2021-11-08 09:30:00.000"))]
    reasons = [r.reason for r in cleaning.quarantine_ticks(raw).orderBy("trading_time").collect()]
    assert sorted(reasons) == sorted(["bad_price", "bad_price", "bad_price", "bad_date", "bad_date", "bad_time", "bad_time"])
    report = {r.status: r.rows for r in cleaning.tick_quality_report(raw).collect()}
    assert report == {"bad_price": 3, "bad_date": 2, "bad_time": 2, "kept": 2}


def test_price_parsing(spark):
    texts = [" 12.5 ", "1e50", "-1e50", "NaN", "abc", "", None, "-3", "0", "1f", "Infinity", "0x1p3", ".5", "5.", "+7e-1"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", cast_price("t").alias("p"))
    got = {r.t: r.p for r in df.collect()}
    assert got[" 12.5 "] == 12.5 and got["-3"] == -3.0 and got["0"] == 0.0
    assert got["1e50"] == math.inf and got["-1e50"] == -math.inf and math.isnan(got["NaN"])
    assert got[".5"] == 0.5 and got["5."] == 5.0 and got["+7e-1"] == pytest.approx(0.7, rel=1e-7)
    for bad in ["abc", "", None, "1f", "Infinity", "0x1p3"]:
        assert got[bad] is None


def test_dates_times_and_buckets(spark):
    rows = [("08-11-2021", "09:04:59.999"), ("31-02-2031", "09:00:00"), ("3-3-2031", "09:00:00"),
            ("2031-03-04", "09:00:00"), ("08-11-2021", "25:00:00.000"), ("08-11-2021", "9:5:3"),
            ("08-11-2021", "  "), ("08-11-2021", " 09:05:00.5 "), ("31-12-1969", "23:59:59.999")]
    df = spark.createDataFrame(rows, "d string, t string")
    out = df.select(parse_trading_date("d").alias("day"), "t").select(
        "day", event_time("day", "t").alias("ts")
    ).select("day", "ts", time_bucket_start("ts").alias("b")).collect()
    assert out[0].ts == _ts("2021-11-08 09:04:59.999") and out[0].b == 1636362000
    assert [r.day for r in out[1:4]] == [None, None, None]
    assert [r.ts for r in out[4:7]] == [None, None, None]
    assert out[7].ts == _ts("2021-11-08 09:05:00.500") and out[7].b == 1636362300
    assert out[8].b == -300  # floors before 1970


def test_bars_ignore_row_order_and_repeats(spark):
    # Invented ticks: repeats, ties and shuffled order.
    base = [("X", "E", 1.0, "2031-03-03 09:00:01"), ("X", "E", 3.0, "2031-03-03 09:04:00"),
            ("X", "E", 2.0, "2031-03-03 09:04:00"), ("X", "E", 5.0, "2031-03-03 09:05:00"),
            (None, None, 4.0, "2031-03-03 09:01:00")]
    rows = base + base[:2]
    df = spark.createDataFrame(rows, "id string, sectype string, last float, ts string").select(
        "id", "sectype", "last", F.col("ts").cast("timestamp_ntz").alias("timestamp")
    )
    a = sorted(map(tuple, last_per_bucket(df).collect()), key=repr)
    b = sorted(map(tuple, last_per_bucket(df.repartition(5).orderBy(F.rand(3))).collect()), key=repr)
    assert a == b
    assert sorted((r[0] or "", r[2]) for r in a) == [("", 4.0), ("X", 3.0), ("X", 5.0)]


@pytest.mark.parametrize("batch", [2, 10000])
def test_ema_constant_price_and_batch_edges(spark, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch))
    try:
        n = 50
        rows = [(k, "E", 7.25, dt.datetime(2031, 3, 3) + dt.timedelta(minutes=5 * i)) for k in ("A", "B", None) for i in range(n)]
        df = spark.createDataFrame(rows, "id string, sectype string, last float, timestamp timestamp_ntz")
        out = ema(df.repartition(3), spans=(38,)).collect()
        a = alpha(38)
        for r in out:
            i = (r.timestamp - dt.datetime(2031, 3, 3)) // dt.timedelta(minutes=5) + 1
            assert r.ema == pytest.approx(7.25 * (1 - (1 - a) ** i), rel=1e-12)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_later_ticks_never_change_earlier_rows(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/ticks.parquet")
    full = {(r.id, r.sectype, r.timestamp): r.ema for r in ema_pipeline(raw).collect()}
    cut = dt.datetime(2031, 3, 7)
    early = ema_pipeline(raw.where(F.col("trading_date").isin("03-03-2031", "04-03-2031", "05-03-2031", "06-03-2031")))
    part = {(r.id, r.sectype, r.timestamp): r.ema for r in early.collect()}
    assert part and all(k[2] < cut for k in part)
    for k, v in part.items():
        assert full[k] == v


def test_pipeline_plan_has_two_exchanges_and_one_python_stage(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/ticks.parquet")
    plan = ema_pipeline(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert "rangepartitioning" not in plan
    assert plan.count("MapInPandas") == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chunked_ema_equals_sequential_walk(spark, data_root, scale):
    raw = spark.read.parquet(f"{data_root}/{scale}/ticks.parquet")
    bars = cleaning.timed_ticks(raw)
    from tickframe.operators.bars import last_price_bars

    b = last_price_bars(bars).withColumn("seed", F.when(F.col("sectype") == "I", F.lit(3.5)))
    whole = {(r.id, r.sectype, r.timestamp): (r.ema_38, r.ema_100) for r in ema(b, spans=(38, 100), seed="seed").collect()}
    split = ema(b, spans=(38, 100), seed="seed", chunk=F.date_trunc("hour", "timestamp"))
    got = {(r.id, r.sectype, r.timestamp): (r.ema_38, r.ema_100) for r in split.collect()}
    assert got.keys() == whole.keys()
    for k, (e38, e100) in whole.items():
        assert got[k][0] == pytest.approx(e38, rel=1e-12, abs=1e-12)
        assert got[k][1] == pytest.approx(e100, rel=1e-12, abs=1e-12)


def test_batch_job_on_empty_and_golden_csv(spark, scratch):
    from tickframe.plans.store_jobs import tick_ema_from_csv

    empty = _write(scratch, "empty.csv", "# no rows today\nID,SecType,Last,Trading time,Trading date\n")
    assert tick_ema_from_csv(spark, empty, f"{scratch}/run_empty").count() == 0
    golden = _write(scratch, "golden.csv", GOLDEN_CSV)
    rows = tick_ema_from_csv(spark, golden, f"{scratch}/run_golden")
    assert rows.columns == ["id", "sectype", "last", "ema", "timestamp"]
    assert rows.count() == 7
    rejects = spark.read.parquet(f"{scratch}/run_golden/quarantine")
    assert sorted(r.reason for r in rejects.collect()) == ["incomplete", "incomplete", "incomplete"]


def test_column_rules(spark):
    from pyspark.errors import AnalysisException

    # Invented feed header with odd spacing.
    df = spark.createDataFrame([("x", "E", "1", "09:00:00", "01-01-2031")], "`I D` string, `Sec  Type` string, `Last ` string, `Trading time` string, `Trading date` string")
    once = cleaning.normalize_columns(df)
    assert once.columns == ["i_d", "sec__type", "last_", "trading_time", "trading_date"]
    assert cleaning.normalize_columns(once).columns == once.columns
    with pytest.raises(AnalysisException):
        cleaning.project_ticks(once).collect()


def test_csv_files_are_read_by_their_own_header(spark, scratch):
    first = _write(scratch, "a.csv", "ID,SecType,Last,Trading time,Trading date\nA,E,1,09:00:00.000,08-11-2021\n")
    second = _write(scratch, "b.csv", "SecType,ID,Last,Note,Trading date\nE,B,2,x,08-11-2021\n")
    rows = scan_tick_csv(spark, [first, second]).collect()
    assert {(r.id, r.sectype, r["last"], r.trading_time, r.note) for r in rows} == {
        ("A", "E", "1", "09:00:00.000", None), ("B", "E", "2", None, "x")
    }


def test_day_chunks_match_the_sequential_walk(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/ema_documents.parquet").where("last IS NOT NULL").drop("ema")
    exact = {r._id: r.ema for r in ema(docs, order=("timestamp", "_id")).collect()}
    day = F.to_date("timestamp")
    chunked = {r._id: r.ema for r in ema(docs, order=("timestamp", "_id"), chunk=day).collect()}
    assert chunked.keys() == exact.keys()
    for k, v in exact.items():
        assert chunked[k] == pytest.approx(v, rel=1e-12, abs=1e-12)


def test_batch_job_writes_series_state(spark, scratch):
    from tickframe.plans.store_jobs import latest_state, run_tick_ema_job, series_state
    from tickframe.sources.document_store import scan_documents

    golden = _write(scratch, "golden.csv", GOLDEN_CSV)
    store, state = f"{scratch}/store", f"{scratch}/state"
    run_tick_ema_job(spark, golden, store, quarantine=f"{scratch}/q", state_out=state)
    got = sorted(map(repr, map(tuple, latest_state(spark.read.parquet(state)).collect())))
    want = sorted(map(repr, map(tuple, series_state(scan_documents(spark, store)).collect())))
    assert got == want and len(got) == 4


def test_batch_job_takes_other_parameters_and_keeps_earlier_rejects(spark, scratch):
    from tickframe.operators.bars import last_price_bars
    from tickframe.plans.store_jobs import run_tick_ema_job
    from tickframe.sources.document_store import scan_documents

    golden = _write(scratch, "golden.csv", GOLDEN_CSV)
    for run in (1, 2):
        run_tick_ema_job(
            spark, golden, f"{scratch}/store{run}", quarantine=f"{scratch}/q", width_seconds=60, span=3, seed=10.0
        )
    assert spark.read.parquet(f"{scratch}/q").count() == 6
    bars = last_price_bars(cleaning.timed_ticks(scan_tick_csv(spark, golden)), 60).orderBy("timestamp").collect()
    state, want = {}, {}
    for bar in bars:
        series = (bar.id, bar.sectype)
        state[series] = (bar.last + state.get(series, 10.0)) / 2
        want[*series, bar.timestamp] = pytest.approx(state[series])
    assert {(r.id, r.sectype, r.timestamp): r.ema for r in scan_documents(spark, f"{scratch}/store1").collect()} == want
