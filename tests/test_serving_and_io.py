"""Serving shapes, stores, snapshots and the message log."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tickframe.operators import messages, serving
from tickframe.plans import message_jobs, serving_jobs, store_jobs
from tickframe.sources import message_log
from tickframe.sources.document_store import scan_bars, scan_documents, sink_documents
from tickframe.functions.ticks import ntz_literal

DOC_SCHEMA = "_id string, id string, sectype string, last double, ema double, timestamp timestamp_ntz"


def _docs(spark, n):
    # Invented stored EMA rows for the test.
    t0 = dt.datetime(2031, 3, 3, 9)
    rows = [(f"{i:024x}", f"S{i % 3}", "E", float(i), i / 2, t0 + dt.timedelta(minutes=i)) for i in range(n)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def test_listing_sizes(spark):
    for n, expected in [(0, 0), (100, 100), (101, 100)]:
        page = serving.list_trade_events(serving.trade_event_view(_docs(spark, n))).collect()
        assert len(page) == expected
        assert [r["rank"] for r in page] == list(range(1, expected + 1))


def test_listing_is_stable_and_ordered(spark, data_root):
    folder = f"{data_root}/odd"
    a = [tuple(r) for r in serving_jobs.list_trade_events(spark, folder).collect()]
    b = [tuple(r) for r in serving_jobs.list_trade_events(spark, folder).collect()]
    assert a == b
    assert a[0][2] is None  # null symbols first


def test_trade_event_view_flags_missing_fields(spark):
    # Invented document with missing fields.
    df = spark.createDataFrame([("x", None, "E", None, 1.0, None)], DOC_SCHEMA)
    (row,) = serving.trade_event_view(df).collect()
    assert list(row.invalid) == ["symbol", "last", "timestamp"]


def test_json_export(spark):
    # Invented document with a non-ASCII symbol and a null field.
    df = spark.createDataFrame(
        [("a1", "ÉTÉ.FR", None, 5.119999885559082, 0.25, dt.datetime(2031, 3, 3, 9, 44, 5))], DOC_SCHEMA
    )
    (row,) = serving.trade_events_json(serving.trade_event_view(df).drop("invalid")).collect()
    assert json.loads(row.json) == {
        "_id": "a1", "symbol": "ÉTÉ.FR", "last": 5.119999885559082, "ema": 0.25, "timestamp": "2031-03-03T09:44:05.000"
    }


def test_chart_series_empty_and_merged(spark):
    assert serving.chart_series(serving.trade_event_view(_docs(spark, 0))).count() == 0
    # Invented documents: one symbol under two security types at the same time.
    t = dt.datetime(2031, 3, 3, 9)
    df = spark.createDataFrame(
        [("b", "S", "I", 1.0, 2.0, t), ("a", "S", "E", 1.0, 1.0, t), ("c", "S", None, 1.0, 3.0, t)], DOC_SCHEMA
    )
    (row,) = serving.chart_series(serving.trade_event_view(df)).collect()
    assert row.dataset.label == "S" and list(row.dataset.data) == [3.0, 1.0, 2.0]


def test_dedupe_and_upsert_are_idempotent(spark, data_root):
    folder = f"{data_root}/odd"
    docs = serving_jobs.documents(spark, folder)
    once = serving.dedupe_documents(docs)
    twice = serving.dedupe_documents(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    fresh = store_jobs.ema_pipeline(spark.read.parquet(f"{folder}/ticks.parquet"))
    merged = serving.upsert_bars(docs, fresh)
    again = serving.upsert_bars(merged, fresh)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_document_store_appends(spark, scratch):
    rows = _docs(spark, 5).drop("_id")
    store = f"{scratch}/store"
    sink_documents(rows.limit(0), store)
    assert scan_documents(spark, store).count() == 0
    sink_documents(rows, store)
    sink_documents(rows, store)
    back = scan_documents(spark, store)
    assert back.count() == 10 and back.select("_id").distinct().count() == 10
    sink_documents(rows, f"{scratch}/by_day", partition_by_date=True)
    assert spark.read.parquet(f"{scratch}/by_day").select("trading_date").distinct().count() == 1


def test_trade_event_messages_hold_the_events(spark, data_root):
    folder = f"{data_root}/odd"
    events = {r["_id"]: r for r in serving_jobs.trade_event_view(spark, folder).collect()}
    for job in (message_jobs.encode_trade_events, message_jobs.publish_ema_messages):
        sent = job(spark, folder).collect()
        assert len(sent) == len(events)
        for r in sent:
            body = json.loads(r.value)
            event = events[body["_id"]]
            assert (r.key, body.get("symbol"), body.get("sectype")) == (event.symbol, event.symbol, event.sectype)
            assert (body.get("last"), body.get("ema")) == (event.last, event.ema)


def test_incremental_update_twice_changes_nothing(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{folder}/ticks.parquet")
    cutoff = dt.datetime(2031, 3, 10)
    store = f"{scratch}/store"
    full = store_jobs.ema_pipeline(raw)
    prior = full.where(F.col("timestamp") < ntz_literal(cutoff))
    sink_documents(prior, store)
    store_jobs.extend_ema_store(raw, store, cutoff)
    first = scan_documents(spark, store).count()
    store_jobs.extend_ema_store(raw, store, cutoff)
    assert scan_documents(spark, store).count() == first == full.count()


def test_publish_round_trip_and_key_partitions(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    decoded = message_jobs.decode_messages(spark, folder).where(F.col("topic") == "tick-feed")
    rows = decoded.select("key", "value", "partition", "offset")
    log = f"{scratch}/log"
    message_log.publish(rows, log, "copy", order_by=["offset", "partition"])
    back = message_log.read_log(spark, f"{log}/copy", "copy")
    got = messages.decode_messages(back)
    assert sorted(map(tuple, got.select("key", "value").collect()), key=repr) == sorted(
        map(tuple, decoded.select("key", "value").collect()), key=repr
    )
    per_key = got.where(F.col("key").isNotNull()).groupBy("key").agg(F.countDistinct("partition").alias("p"))
    assert per_key.where(F.col("p") > 1).count() == 0
    message_log.publish(rows, log, "copy")
    assert message_log.read_log(spark, f"{log}/copy").count() == 2 * decoded.count()
    again = message_log.read_log(spark, f"{log}/copy")
    assert again.select("partition", "offset").distinct().count() == again.count()


def test_tick_feed_payloads_round_trip(spark, data_root):
    folder = f"{data_root}/odd"
    raw = spark.read.parquet(f"{folder}/ticks.parquet")
    got = message_jobs.tick_feed_messages(raw).collect()
    src = raw.select("id", "sectype", "last", "trading_time", "trading_date").collect()
    want = sorted(
        (repr(r.id), json.dumps({k: v for k, v in r.asDict().items() if v is not None}, sort_keys=True)) for r in src
    )
    have = sorted((repr(r.key), json.dumps(json.loads(r.value), sort_keys=True)) for r in got)
    assert have == want


def test_json_document_store_round_trip(spark, scratch):
    rows = _docs(spark, 7)
    store = f"{scratch}/json_store"
    sink_documents(rows, store, fmt="json")
    back = scan_documents(spark, store, fmt="json")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)


def test_command_line_runs_a_job(spark, data_root, scratch, capsys):
    from tickframe.__main__ import main

    assert main(["--list"]) == 0
    assert "tick_quality_report" in capsys.readouterr().out
    out = f"{scratch}/report"
    assert main(["tick_quality_report", "--data", f"{data_root}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() >= 1


def test_incremental_update_from_a_state_table(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{folder}/ticks.parquet")
    cutoff = dt.datetime(2031, 3, 10)
    full = store_jobs.ema_pipeline(raw)
    store = f"{scratch}/store"
    sink_documents(full.where(F.col("timestamp") < ntz_literal(cutoff)), store)
    state = store_jobs.series_state(scan_documents(spark, store))
    state.write.parquet(f"{scratch}/state")
    store_jobs.extend_ema_store(raw, store, cutoff, state=spark.read.parquet(f"{scratch}/state"))
    got = {(r.id, r.sectype, r.timestamp): r.ema for r in scan_documents(spark, store).collect()}
    want = {(r.id, r.sectype, r.timestamp): r.ema for r in full.collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)


def test_incremental_updates_chain_through_state_tables(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    raw = spark.read.parquet(f"{folder}/ticks.parquet")
    full = store_jobs.ema_pipeline(raw)
    first_cut, second_cut = dt.datetime(2031, 3, 7), dt.datetime(2031, 3, 12)
    store = f"{scratch}/store"
    sink_documents(full.where(F.col("timestamp") < ntz_literal(first_cut)), store)
    store_jobs.series_state(scan_documents(spark, store)).write.parquet(f"{scratch}/s0")
    early = raw.where(~F.col("trading_date").isin("12-03-2031", "13-03-2031", "14-03-2031"))
    for _ in range(2):  # a rerun for the same cutoff changes nothing
        store_jobs.extend_ema_store(
            early, store, first_cut, state=spark.read.parquet(f"{scratch}/s0"), state_out=f"{scratch}/s1"
        )
    store_jobs.extend_ema_store(raw, store, second_cut, state=spark.read.parquet(f"{scratch}/s1"), state_out=f"{scratch}/s2")
    got = {(r.id, r.sectype, r.timestamp): r.ema for r in scan_documents(spark, store).collect()}
    want = {(r.id, r.sectype, r.timestamp): r.ema for r in full.collect()}
    assert got == want
    final_state = sorted(
        map(tuple, store_jobs.latest_state(spark.read.parquet(f"{scratch}/s2")).collect()), key=repr
    )
    assert final_state == sorted(map(tuple, store_jobs.series_state(scan_documents(spark, store)).collect()), key=repr)


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    from tickframe.workspace import checkpoint_root, run_folder

    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_a_late_tick_replaces_the_bars_it_changes(spark, scratch):
    # Made-up ticks: the last one is reported after the first update.
    columns = "id string, sectype string, last string, trading_time string, trading_date string"
    ticks = [("A", "E", str(i), f"09:{5 * i:02d}:00.000", f"{day}-03-2031") for day in ("07", "10") for i in range(6)]
    late = [("A", "E", "50", "09:11:00.000", "10-03-2031")]
    cutoff, store, state = dt.datetime(2031, 3, 10), f"{scratch}/store", f"{scratch}/state"
    day_one = spark.createDataFrame(ticks[:6], columns)
    sink_documents(store_jobs.ema_pipeline(day_one), store, partition_by_date=False)
    store_jobs.series_state(scan_documents(spark, store)).write.parquet(state)
    for rows in (ticks, ticks + late, ticks + late):
        raw = spark.createDataFrame(rows, columns)
        store_jobs.extend_ema_store(raw, store, cutoff, state=spark.read.parquet(state), state_out=state)
        got = {(r.id, r.timestamp): r.ema for r in scan_bars(spark, store, 300).collect()}
        assert got == {(r.id, r.timestamp): r.ema for r in store_jobs.ema_pipeline(raw).collect()}
    assert scan_documents(spark, store).count() == 12 + 4
    (newest,) = store_jobs.latest_state(spark.read.parquet(state)).collect()
    assert newest.seed == got["A", newest.timestamp]


def test_a_time_filter_skips_the_folders_of_earlier_days(spark, scratch):
    rows = _docs(spark, 2000)
    sink_documents(rows, f"{scratch}/by_day", partition_by_date=True)
    since = dt.datetime(2031, 3, 4, 3)
    found = scan_documents(spark, f"{scratch}/by_day", since=since)
    assert found.count() == rows.where(F.col("timestamp") >= ntz_literal(since)).count() > 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "trading_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_repeated_documents_are_no_drift_and_state_continues_a_store(spark, scratch):
    docs = _docs(spark, 6).withColumn("id", F.lit("S")).drop("ema")
    from tickframe.operators.smoothing import ema

    right = ema(docs).select("_id", "id", "sectype", "last", "ema", "timestamp")
    repeat = right.where("last = 2").withColumn("_id", F.lit("f" * 24))
    right.unionByName(repeat).write.parquet(f"{scratch}/ema_documents.parquet")
    (series,) = serving_jobs.ema_store_drift(spark, scratch).collect()
    assert (series.documents, series.drifted) == (6, 0)
    state = store_jobs.ema_store_state(spark, scratch)
    columns = "id string, sectype string, last string, trading_time string, trading_date string"
    raw = spark.createDataFrame([("S", "E", "8", "10:00:00.000", "04-03-2031")], columns)
    store = f"{scratch}/new"
    sink_documents(right.limit(0), store)
    store_jobs.extend_ema_store(raw, store, dt.datetime(2031, 3, 4), state=state)
    (row,) = scan_documents(spark, store).collect()
    assert row.ema == 8 * (2 / 39) + state.first().seed * (1 - 2 / 39)
