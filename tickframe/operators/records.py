"""Bulk changes to a keyed record collection: validate, insert, look up, patch, delete.

Records have a key ``_id`` and three required text fields. Change requests carry
``seq`` (order of record), ``op`` (insert, patch or delete), ``_id`` and the fields.
Replaying a log is expressed as joins, running scans and aggregates over the whole
log at once (see ``tickframe.operators.scans``), never as a per-request loop.

Rules, applied in ascending ``seq``, each request seeing earlier effects:
    insert  'invalid' when a required field is null (nothing claimed); else
            'duplicate' when the key exists at that moment; else 'inserted'.
            A null key gets a new key derived from the log and the request's ``seq``.
    patch   'not_found' for a null or absent key; 'unchanged' when no field is
            given or all given fields equal the current ones; else 'updated'.
            Given (non-null) fields replace the stored ones; nulls never clear.
    delete  'deleted' when the key exists; else 'not_found'.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.encoding import missing_fields
from tickframe.operators.scans import DEFAULT_BLOCK, last_before, last_value, total_before

KEY = "_id"
FIELDS = ("title", "author", "synopsis")

INSERTED = "inserted"
DUPLICATE = "duplicate"
INVALID = "invalid"
UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"
NOT_FOUND = "not_found"


def log_fingerprint(changes: DataFrame) -> str:
    """Text that tells this change log from others: a digest over all its requests, in any order."""
    row = F.xxhash64(*changes.columns).cast("decimal(38,0)")
    n, total = changes.agg(F.count(F.lit(1)), F.sum(row)).first()
    return f"{n}:{total}"


def generated_key(seq, log: str) -> F.Column:
    """A lower-case UUID-shaped key derived from the log's name and a request's sequence number.

    The same record sent again in another log gets another key. Every query over one log
    (snapshot and outcomes, or a rerun after a failure) agrees on its keys without
    materialising anything first.
    """
    h = F.sha2(F.concat_ws(":", F.lit(log), F.col(seq).cast("string")), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.concat(F.lit("a"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def validate_records(requests: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Label each request with the required fields it lacks: seq, missing, valid.

    Empty or blank text counts as present. Split with ``valid`` into accepted
    records and rejects.
    """
    missing = missing_fields(fields)
    return requests.select("seq", missing.alias("missing")).withColumn(
        "valid", F.size("missing") == 0
    )


def lookup_records(table: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """Stored rows whose key is among the requested keys, each once (a semi-join)."""
    wanted = keys.select(F.col(key).alias("_wanted")).where(F.col("_wanted").isNotNull())
    return table.join(wanted, table[key] == wanted["_wanted"], "left_semi")


@dataclass(frozen=True)
class Replay:
    """Result of replaying a change log: per-request outcomes, the final snapshot, and the
    requests that changed a record, each with the record's fields after it."""

    outcomes: DataFrame
    snapshot: DataFrame
    effects: DataFrame


def _with_texts(rows: DataFrame, changes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``new_<field>``: the field's text in the request whose ``seq`` is ``from_<field>``, if any.

    ``rows`` must be distinct. A request that gave several of a row's fields is fetched once for it.
    """
    texts = changes.select(F.col("seq").alias("source"), *[F.col(f).alias(f"text_{f}") for f in fields])
    sources = F.array_distinct(F.array_compact(F.array(*[f"from_{f}" for f in fields])))
    found = rows.withColumn("source", F.explode_outer(sources)).join(texts, "source", "left")
    return found.groupBy(rows.columns).agg(
        *[F.max(F.when(F.col("source") == F.col(f"from_{f}"), F.col(f"text_{f}"))).alias(f"new_{f}") for f in fields]
    )


def replay_changes(
    table: DataFrame,
    changes: DataFrame,
    fields: Sequence[str] = FIELDS,
    block: int = DEFAULT_BLOCK,
    stage: Callable[[DataFrame], DataFrame] | None = None,
    log: str | None = None,
) -> Replay:
    """Replay ``changes`` against ``table`` in ascending ``seq``.

    ``log`` names the log for the keys it generates, and must differ between logs; without
    it, the content of ``changes`` does.

    The running steps carry digests of the texts and the ``seq`` of each field's last write. The
    texts themselves are fetched once at the end, for the records that changed.

    Both results come from the same replayed requests. A caller that uses both passes
    ``stage``, which writes those requests once and reads them back.

    ``outcomes``: seq, op, _id (given, or generated for an accepted keyless insert),
    outcome, missing. ``snapshot``: the final collection with the table's columns.
    ``effects``: _id, seq, outcome, was_stored and the fields; of a delete, the last ones.
    """
    fields = list(fields)
    log = log_fingerprint(changes) if log is None else log
    is_insert = F.col("op") == "insert"
    valid = F.size(missing_fields(fields)) == 0
    req = changes.select(
        "seq", "op", F.col(KEY).alias("given_key"), *fields
    ).withColumn("missing", F.when(is_insert, missing_fields(fields)).otherwise(F.array().cast("array<string>")))
    req = req.withColumn("valid_insert", is_insert & valid)
    req = req.withColumns({f: F.sha2(f, 256) for f in fields})
    req = req.withColumn(
        "key",
        F.when(F.col("valid_insert") & F.col("given_key").isNull(), generated_key("seq", log)).otherwise(
            F.col("given_key")
        ),
    )

    keyed = req.where(F.col("key").isNotNull())
    unkeyed = req.where(F.col("key").isNull())

    # Only stored records that some request names take part in the replay: a
    # semi-join against the requested keys (small next to the collection, so
    # adaptive execution can broadcast them) keeps the collection unshuffled.
    requested = keyed.select(F.col("key").alias("r_key")).distinct()
    initial = table.join(requested, table[KEY] == requested["r_key"], "left_semi").select(
        F.col(KEY).alias("b_key"), F.lit(True).alias("b_exists"), *[F.sha2(f, 256).alias(f"b_{f}") for f in fields]
    )
    keyed = keyed.join(initial, keyed["key"] == initial["b_key"], "left").drop("b_key")
    keyed = keyed.withColumn("b_exists", F.coalesce("b_exists", F.lit(False)))

    # Existence: an accepted insert always leaves the key present, a delete absent.
    keyed = keyed.withColumn(
        "presence",
        F.when(F.col("valid_insert"), F.lit(True)).when(F.col("op") == "delete", F.lit(False)),
    )
    keyed = last_before(keyed, "key", "seq", ["presence"], block=block)
    keyed = keyed.withColumn("exists", F.coalesce("presence_before", "b_exists"))

    # Field writes: an insert into an absent key writes every field; a patch of a
    # present key writes its non-null fields.
    writes_all = F.col("valid_insert") & ~F.col("exists")
    writes_patch = (F.col("op") == "patch") & F.col("exists")
    for f in fields:
        keyed = keyed.withColumn(f"w_{f}", F.when((writes_all | writes_patch) & F.col(f).isNotNull(), F.struct("seq", F.col(f).alias("digest"))))
    keyed = last_before(keyed, "key", "seq", [f"w_{f}" for f in fields], block=block)
    if stage:
        keyed = stage(keyed)
    for f in fields:
        keyed = keyed.withColumn(f"cur_{f}", F.coalesce(F.col(f"w_{f}_before.digest"), F.col(f"b_{f}")))

    changed = F.lit(False)
    for f in fields:
        changed = changed | (F.col(f).isNotNull() & ~F.col(f).eqNullSafe(F.col(f"cur_{f}")))
    outcome = (
        F.when(is_insert & ~F.col("valid_insert"), F.lit(INVALID))
        .when(is_insert & F.col("exists"), F.lit(DUPLICATE))
        .when(is_insert, F.lit(INSERTED))
        .when((F.col("op") == "patch") & ~F.col("exists"), F.lit(NOT_FOUND))
        .when(F.col("op") == "patch", F.when(changed, F.lit(UPDATED)).otherwise(F.lit(UNCHANGED)))
        .when(F.col("op") == "delete", F.when(F.col("exists"), F.lit(DELETED)).otherwise(F.lit(NOT_FOUND)))
    )
    keyed_out = keyed.select("seq", "op", F.col("key").alias(KEY), outcome.alias("outcome"), "missing")
    unkeyed_out = unkeyed.select(
        "seq",
        "op",
        F.lit(None).cast("string").alias(KEY),
        F.when(is_insert, F.lit(INVALID)).otherwise(F.lit(NOT_FOUND)).alias("outcome"),
        "missing",
    )
    outcomes = keyed_out.unionByName(unkeyed_out)
    after = keyed.select(
        F.col("key").alias("r_key"), "seq", outcome.alias("outcome"), F.col("b_exists").alias("was_stored"),
        *[F.coalesce(f"w_{f}.seq", f"w_{f}_before.seq").alias(f"from_{f}") for f in fields],
    ).where(F.col("outcome").isin(INSERTED, UPDATED, DELETED))
    after = _with_texts(after, changes, fields)
    collection = table.select(KEY, *[F.col(f).alias(f"old_{f}") for f in fields])
    effects = after.join(collection, F.col("r_key") == F.col(KEY), "left").select(
        F.col("r_key").alias(KEY), "seq", "outcome", "was_stored",
        *[F.coalesce(f"new_{f}", f"old_{f}").alias(f) for f in fields],
    )

    # Final state per touched key (one row per key): last presence, last write of
    # each field, and whether the key was stored before.
    final = last_value(
        keyed, "key", "seq", ["presence", *[f"w_{f}" for f in fields]],
        extra=[F.max("b_exists").alias("was_stored")],
    ).select("key", "presence_last", "was_stored", *[F.col(f"w_{f}_last.seq").alias(f"from_{f}") for f in fields])
    final = _with_texts(final, changes, fields)
    # Stored records: kept unless finally absent, each field its last write if any.
    stored = collection.join(final, F.col(KEY) == F.col("key"), "left").where(
        F.coalesce(F.col("presence_last"), F.lit(True))
    )
    stored_rows = stored.select(KEY, *[F.coalesce(f"new_{f}", f"old_{f}").alias(f) for f in fields])
    # New records: keys not stored before that end up present (all fields written).
    new_rows = final.where(~F.col("was_stored") & F.coalesce(F.col("presence_last"), F.lit(False))).select(
        F.col("key").alias(KEY), *[F.col(f"new_{f}").alias(f) for f in fields]
    )
    snapshot = stored_rows.unionByName(new_rows)
    return Replay(outcomes=outcomes, snapshot=snapshot, effects=effects)


def record_history(table: DataFrame, effects: DataFrame, fields: Sequence[str] = FIELDS, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every version each record had: _id, version, the fields, from_seq and to_seq.

    ``effects`` come from ``replay_changes`` over ``table`` and are read several times, so
    stage them first. A stored record is version 1, without ``from_seq``; the current version
    has no ``to_seq``. Versions are numbered over sequence numbers alone, in blocks of the
    sequence, and the texts join them afterwards.
    """
    starts = (F.col("outcome") != DELETED).cast("int")
    slim = effects.select(KEY, "seq", "was_stored", starts.alias("starts"), (-F.col("seq")).alias("reversed"), F.col("seq").alias("next"))
    numbered = total_before(last_before(slim, KEY, "reversed", ["next"], "_seq", block), KEY, "seq", "starts", block)
    version = F.col("starts_before") + F.col("was_stored").cast("int") + 1
    logged = numbered.where("starts = 1").select(F.col("seq").alias("from_seq"), version.cast("int").alias("version"), F.col("next_seq").alias("to_seq"))
    logged = logged.join(effects.drop("outcome", "was_stored"), F.col("from_seq") == F.col("seq"))
    ended = effects.where("was_stored").groupBy(F.col(KEY).alias("ended")).agg(F.min("seq").alias("to_seq"))
    stored = table.join(ended, F.col(KEY) == F.col("ended"), "left").withColumn("version", F.lit(1)).withColumn("from_seq", F.lit(None).cast("bigint"))
    columns = [KEY, "version", *fields, "from_seq", "to_seq"]
    return stored.select(columns).unionByName(logged.select(columns))


def records_json(table: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Each record as one JSON object of _id and its fields; null fields left out."""
    body = F.struct(F.col(KEY), *[F.col(f) for f in fields])
    return table.select(KEY, F.to_json(body).alias("json"))
