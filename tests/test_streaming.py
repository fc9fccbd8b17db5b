"""Streaming jobs: equal to their batch counterparts, and exactly once across restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import canon, close
from tickframe.operators import messages
from tickframe.operators.bars import last_price_bars
from tickframe.operators.records import replay_changes
from tickframe.plans import message_jobs, stream_jobs
from tickframe.sources.message_log import LOG_SCHEMA, read_log
from tickframe.streaming import bars as bar_stream
from tickframe.streaming import ingest, records, ticks
from tickframe.streaming.common import run_to_end

TOPIC = "tick-feed"


def message_log_path(folder):
    return message_jobs.log_location(folder)


def _rows(df):
    return sorted((canon(tuple(r)) for r in df.collect()), key=repr)


def test_ingest_is_exactly_once_across_restart(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    log = read_log(spark, message_log_path(folder))
    source = f"{scratch}/source"
    log.where(F.col("partition") <= 1).write.parquet(f"{source}/a")
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    run_to_end(ingest.start_ingest(spark, source + "/*", TOPIC, sink, ckpt))
    first = spark.read.parquet(sink).count()
    log.where(F.col("partition") > 1).write.parquet(f"{source}/b")
    run_to_end(ingest.start_ingest(spark, source + "/*", TOPIC, sink, ckpt))
    got = spark.read.parquet(sink)
    want = messages.decode_messages(log.where(F.col("topic") == TOPIC))
    assert 0 < first < got.count()
    assert _rows(got) == _rows(want)
    assert got.select("topic", "partition", "offset").distinct().count() == got.count()
    # A third run with no new input adds nothing.
    run_to_end(ingest.start_ingest(spark, source + "/*", TOPIC, sink, ckpt))
    assert spark.read.parquet(sink).count() == got.count()


def test_parse_ticks_stream_equals_batch(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    log_path = message_log_path(folder)
    run_to_end(ticks.start_parse_ticks(spark, log_path, TOPIC, f"{scratch}/t", f"{scratch}/q", f"{scratch}/c"))
    got = ticks.read_batches(spark, f"{scratch}/t")
    want = messages.parse_tick_messages(read_log(spark, log_path), TOPIC)
    assert _rows(got) == _rows(want)
    bad = ticks.read_batches(spark, f"{scratch}/q")
    total = read_log(spark, log_path, TOPIC).count()
    assert bad.count() + got.count() == total
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "empty_payload", "malformed_json", "not_an_object", "incomplete", "bad_price", "bad_date", "bad_time"
    }


def _emas_so_far(spark, scratch, flushed="flushed"):
    closed = spark.read.schema(bar_stream.EMA_SCHEMA).parquet(f"{scratch}/ema")
    still_open = bar_stream.open_ema(spark.read.parquet(f"{scratch}/{flushed}"), closed)
    return _rows(closed.unionByName(still_open))


def test_bars_and_ema_streams_equal_batch(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    log_path = message_log_path(folder)
    run_to_end(bar_stream.start_bars(spark, log_path, TOPIC, f"{scratch}/bars", f"{scratch}/bc"))
    bar_stream.flush_open_bars(spark, log_path, TOPIC, f"{scratch}/bars", f"{scratch}/flushed")
    got = spark.read.parquet(f"{scratch}/bars").unionByName(spark.read.parquet(f"{scratch}/flushed"))
    parsed = messages.parse_tick_messages(read_log(spark, log_path), TOPIC).select("id", "sectype", "last", "timestamp")
    want = last_price_bars(parsed)
    assert _rows(got) == _rows(want)

    run_to_end(bar_stream.start_ema(spark, f"{scratch}/bars", f"{scratch}/ema", f"{scratch}/ec"))
    ema_got = _emas_so_far(spark, scratch)
    ema_want = sorted((canon(tuple(r)) for r in message_jobs.ema_from_log(read_log(spark, log_path)).collect()), key=repr)
    assert len(ema_got) == len(ema_want)
    assert all(close(g, w) for g, w in zip(ema_got, ema_want))


def test_record_changes_stream_restarts_without_loss(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    books = spark.read.parquet(f"{folder}/books.parquet")
    changes = spark.read.parquet(f"{folder}/book_changes.parquet")
    cut = changes.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq)")).first()[0]
    source = f"{scratch}/changes"
    changes.where(F.col("seq") <= cut).write.parquet(f"{source}/a")
    state, ckpt = f"{scratch}/state", f"{scratch}/ckpt"
    initial = f"{folder}/books.parquet"
    run_to_end(records.start_record_changes(spark, initial, source + "/*", state, ckpt))
    changes.where(F.col("seq") > cut).write.parquet(f"{source}/b")
    run_to_end(records.start_record_changes(spark, initial, source + "/*", state, ckpt))
    want = replay_changes(books, changes, log=state)
    assert _rows(records.current_snapshot(spark, state, initial)) == _rows(want.snapshot)
    assert _rows(records.all_outcomes(spark, state)) == _rows(want.outcomes)


def test_ema_stream_goes_on_after_open_bars_were_read(spark, data_root, scratch):
    log = read_log(spark, message_log_path(f"{data_root}/sf0.001"), TOPIC)
    early = F.col("timestamp") < "2031-03-10"
    source, counts = f"{scratch}/source", []
    for name, part in (("a", early), ("b", ~early)):
        log.where(part).write.parquet(f"{source}/{name}")
        bars = bar_stream.start_bars(
            spark, source + "/*", TOPIC, f"{scratch}/bars", f"{scratch}/bc", lateness="2 hours"
        )
        run_to_end(bars)
        bar_stream.flush_open_bars(spark, source + "/*", TOPIC, f"{scratch}/bars", f"{scratch}/flushed_{name}")
        run_to_end(bar_stream.start_ema(spark, f"{scratch}/bars", f"{scratch}/ema", f"{scratch}/ec"))
        got = _emas_so_far(spark, scratch, f"flushed_{name}")
        counts.append(len(got))
    want = _rows(message_jobs.ema_from_log(log))
    assert 0 < counts[0] < counts[1] == len(want)
    assert all(close(g, w) for g, w in zip(got, want))


def test_a_repeated_batch_of_ticks_is_read_once(spark, data_root, scratch):
    log = read_log(spark, message_log_path(f"{data_root}/sf0.001"))
    write = ticks._write_batch(f"{scratch}/ticks", f"{scratch}/quarantine")
    for _ in range(2):
        write(messages.classify_tick_messages(log, TOPIC), 0)
    assert _rows(ticks.read_batches(spark, f"{scratch}/ticks")) == _rows(messages.parse_tick_messages(log, TOPIC))
    assert _rows(ticks.read_batches(spark, f"{scratch}/quarantine")) == _rows(messages.quarantine_tick_messages(log, TOPIC))


def test_batch_quarantine_counts_match_stream(spark, data_root):
    log = read_log(spark, message_log_path(f"{data_root}/odd"))
    bad = messages.quarantine_tick_messages(log, TOPIC)
    good = messages.parse_tick_messages(log, TOPIC)
    assert bad.count() + good.count() == log.where(F.col("topic") == TOPIC).count()
    assert bad.columns == ["topic", "partition", "offset", "payload", "reason"]


def _two_part_source(spark, folder, scratch):
    """Copy the log into a source folder in two steps, for a run before and after."""
    log = read_log(spark, message_log_path(folder))
    source = f"{scratch}/source"
    return log, source, lambda part: log.where(
        F.col("partition") <= 1 if part == 0 else F.col("partition") > 1
    ).write.parquet(f"{source}/{part}")


def test_parse_ticks_stream_restarts_without_loss(spark, data_root, scratch):
    log, source, add = _two_part_source(spark, f"{data_root}/odd", scratch)
    add(0)
    args = (spark, source + "/*", TOPIC, f"{scratch}/t", f"{scratch}/q", f"{scratch}/c")
    run_to_end(ticks.start_parse_ticks(*args))
    first = ticks.read_batches(spark, f"{scratch}/t").count()
    add(1)
    run_to_end(ticks.start_parse_ticks(*args))
    got = ticks.read_batches(spark, f"{scratch}/t")
    assert 0 < first < got.count()
    assert _rows(got) == _rows(messages.parse_tick_messages(log, TOPIC))


def test_bars_stream_restarts_without_loss(spark, data_root, scratch):
    log, source, add = _two_part_source(spark, f"{data_root}/sf0.001", scratch)
    add(0)
    bars, ckpt = f"{scratch}/bars", f"{scratch}/bc"
    run_to_end(bar_stream.start_bars(spark, source + "/*", TOPIC, bars, ckpt, lateness="100 days"))
    add(1)
    run_to_end(bar_stream.start_bars(spark, source + "/*", TOPIC, bars, ckpt, lateness="100 days"))
    bar_stream.flush_open_bars(spark, source + "/*", TOPIC, bars, f"{scratch}/flushed")
    got = spark.read.parquet(bars).unionByName(spark.read.parquet(f"{scratch}/flushed"))
    parsed = messages.parse_tick_messages(log, TOPIC).select("id", "sectype", "last", "timestamp")
    assert _rows(got) == _rows(last_price_bars(parsed))


def test_only_one_complete_object_is_a_tick(spark):
    from tickframe.operators.messages import classify_tick_messages

    # Made up for this test: one good payload and ways to spoil it.
    good = '{"id":"A","sectype":"E","last":"1","trading_time":"09:00:00.000","trading_date":"03-03-2031"}'
    payloads = [good, f" {good} ", good + good, good + "}", good + "]", good + "] rest", good + ",0", good.replace('"', "'"), f'{good},"v":{good}', f"[{good}]", "5"]
    rows = [(None, bytearray(p.encode()), "tick-feed", 0, i) for i, p in enumerate(payloads)]
    log = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    reasons = [r.reason for r in classify_tick_messages(log).orderBy("offset").collect()]
    assert reasons == [None, None, *["malformed_json"] * 7, "not_an_object", "not_an_object"]


def test_a_stream_started_at_the_end_reads_only_later_messages(spark, data_root, scratch):
    log, source, add = _two_part_source(spark, f"{data_root}/odd", scratch)
    add(0)
    args = (spark, source + "/*", TOPIC, f"{scratch}/sink", f"{scratch}/c")
    run_to_end(ingest.start_ingest(*args, starting="latest"))
    assert spark.read.schema("offset bigint").parquet(f"{scratch}/sink").isEmpty()
    add(1)
    for _ in range(2):
        run_to_end(ingest.start_ingest(*args, starting="latest"))
    later = log.where((F.col("topic") == TOPIC) & (F.col("partition") > 1))
    assert _rows(spark.read.parquet(f"{scratch}/sink")) == _rows(messages.decode_messages(later))


def test_broker_options_and_message_order(spark):
    from tickframe.sources.message_log import in_key_order, kafka_stream_options

    got = kafka_stream_options("host:1", "t", "latest", 5, 8, {"kafka.security.protocol": "SSL"})
    assert got == {
        "kafka.bootstrap.servers": "host:1", "subscribe": "t", "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5", "minPartitions": "8", "kafka.security.protocol": "SSL",
    }
    # Made-up messages of three keys, given in reverse.
    rows = spark.createDataFrame([(f"k{i % 3}", str(i), i) for i in reversed(range(60))], "key string, value string, n int")
    sent = in_key_order(rows.repartition(7), ["n"]).select("*", F.spark_partition_id().alias("task")).collect()
    for key in ("k0", "k1", "k2"):
        values = [int(r.value) for r in sent if r.key == key]
        assert values == sorted(values) and len({r.task for r in sent if r.key == key}) == 1


def _log_of_two_files(spark, folder):
    """A message log stored as a folder of two files; returns the tick topic's messages."""
    # Made up for this test: ticks of two instruments, a spoilt payload and a message of another topic.
    def tick(series, price, time):
        return f'{{"id":"{series}","sectype":"E","last":"{price}","trading_time":"{time}","trading_date":"03-03-2031"}}'

    payloads = [tick("A", 1, "09:00:00.000"), tick("A", 2, "09:04:00.000"), tick("B", 3, "09:01:00.000"), "{", tick("A", 4, "12:00:00.000")]
    rows = [(b"k", p.encode(), TOPIC, 0, i, dt.datetime(2031, 3, 3, 9, i), 1) for i, p in enumerate(payloads)]
    log = spark.createDataFrame([*rows, (b"k", b"x", "other", 0, 0, dt.datetime(2031, 3, 3, 9), 1)], LOG_SCHEMA)
    for part in (F.col("offset") < 3, F.col("offset") >= 3):
        log.where(part).coalesce(1).write.mode("append").parquet(message_log_path(folder))
    return log.where(F.col("topic") == TOPIC)


def test_a_log_of_several_files_is_captured_whole(spark, scratch):
    log = _log_of_two_files(spark, scratch)
    assert _rows(stream_jobs.scan_message_stream(spark, scratch)) == _rows(log)
    assert _rows(read_log(spark, message_log_path(scratch), TOPIC)) == _rows(log)


def test_a_change_log_of_several_files_is_applied(spark, data_root, scratch):
    for name in ("books", "book_changes"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(2).write.parquet(f"{scratch}/{name}.parquet")
    # Keys generated for records without one differ from run to run.
    got, want = (stream_jobs.stream_apply_record_changes(spark, folder).drop("_id") for folder in (scratch, f"{data_root}/sf0.001"))
    assert _rows(got) == _rows(want)


def test_a_log_of_several_files_is_ingested_whole(spark, scratch):
    log = _log_of_two_files(spark, scratch)
    assert _rows(stream_jobs.stream_ingest(spark, scratch)) == _rows(messages.decode_messages(log))


def test_bars_come_from_every_file_of_a_log(spark, scratch):
    _log_of_two_files(spark, scratch)
    got = stream_jobs.stream_last_price_bars(spark, scratch).select("id", "last", F.col("timestamp").cast("string")).collect()
    assert sorted(map(tuple, got)) == [("A", 2.0, "2031-03-03 09:04:00"), ("A", 4.0, "2031-03-03 12:00:00"), ("B", 3.0, "2031-03-03 09:01:00")]


def test_ticks_of_every_file_of_a_log_are_parsed(spark, scratch):
    _log_of_two_files(spark, scratch)
    got = stream_jobs.stream_parse_ticks(spark, scratch).select("offset", "id", "last").collect()
    assert sorted(map(tuple, got)) == [(0, "A", 1.0), (1, "A", 2.0), (2, "B", 3.0), (4, "A", 4.0)]
