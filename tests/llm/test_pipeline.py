"""The staged corpus pipeline on small made-up tables, odd rows included."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from tickframe.llm.staging import staged

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, kept string, score string"
LABELS = "doc_id long, quality int, toxic int"
ITEMS = "item_id long, text string"


def _sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def tables():
    """Made up for these tests: noise words, and `horrid` as the only toxic word."""
    rng = random.Random(11)
    texts: dict[int, str | None] = {i: _sentence(rng, 80) for i in range(120)}
    for i in range(0, 40, 2):
        texts[i] = texts[i].replace(" ", " horrid ", 3)
    item, passage = _sentence(rng, 40), _sentence(rng, 60)
    texts[101] = f"{texts[101]} {item} {_sentence(rng, 200)}"
    texts[103], texts[105] = (f"{texts[i]} {passage} {_sentence(rng, 30)}" for i in (103, 105))
    texts[107] = texts[109] = texts[111]
    texts |= {120: None, 121: "", 122: " \n ", 123: "one"}
    labels = [(i, 1, int(i < 40 and i % 2 == 0)) for i in range(80)] + [(None, 1, 1), (81, None, None), (999, 0, 1)]
    return texts, labels, [(1, item), (2, None), (None, item), (3, "")], passage


def _write(spark, folder, documents, labels, items) -> str:
    for name, rows, schema in (("documents", documents, SCHEMA), ("labels", labels, LABELS), ("benchmark", items, ITEMS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def _stages(spark, folder, docs):
    """The rows after each stage but the last, and the packed pieces."""
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        docs = staged(after)
        kept.append({r.doc_id: r for r in docs.collect()})
    return kept, corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()


def test_each_stage_drops_only_what_it_should(spark, tmp_path, tables):
    texts, labels, items, passage = tables
    rows = [(i, t, None, "made up", None if t is None else len(t), "x", None) for i, t in texts.items()]
    folder = _write(spark, tmp_path, [*rows, (None, "no id", None, None, None, None, None)], labels, items)
    (calm, single, cut, clean), pieces = _stages(spark, folder, spark.read.parquet(f"{folder}/documents.parquet"))
    ids = {*texts, None}
    assert set(calm) == ids - set(range(0, 40, 2))
    assert set(single) == set(calm) - {109, 111}
    assert set(cut) == set(single)
    assert passage in cut[103].text and passage not in cut[105].text
    assert all(r.n_chars == len(r.text) for r in cut.values() if r.text is not None)
    assert all(re.findall(r"\S+", r.text or "") == re.findall(r"\S+", texts[i] or "") for i, r in cut.items() if i not in (105, None))
    assert set(clean) == set(cut) - {101}
    assert {p.doc_id for p in pieces} == set(clean)


def test_copies_four_fifths_alike_are_dropped(spark, tmp_path):
    rng = random.Random(2)
    text = _sentence(rng, 80)
    # 68 of 84 five-word shingles are shared: 81 percent.
    changed = " ".join([*text.split()[:72], _sentence(rng, 8)])
    docs = spark.createDataFrame([(1, text), (2, changed), (3, _sentence(rng, 80))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).collect()} == {1, 3}


def test_repeated_rows_and_ids_pass(spark, tmp_path, tables):
    texts, labels, items, _ = tables
    twice = [(i, t, "en", None, 1, None, "y") for i, t in texts.items() if i in (103, 105, 120, 121)] * 2
    folder = _write(spark, tmp_path, [*twice, (103, "another text of the same id", "en", None, 1, None, "y")], labels, items)
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {103, 105, 120, 121}


def test_empty_tables_give_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, _write(spark, tmp_path, [], [], [])).count() == 0
