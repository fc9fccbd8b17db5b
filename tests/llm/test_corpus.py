"""Corpus operators on small made-up texts, compared with plain-Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickframe.llm import language_model, near_dedup
from tickframe.llm.components import connected_components
from tickframe.llm.decontamination import contaminated_pairs
from tickframe.llm.language_id import fit_language_model, identify_language
from tickframe.llm.language_model import score_texts
from tickframe.llm.licences import fit_licence_model, licence_notices
from tickframe.llm.line_rules import clean_lines, line_fails
from tickframe.llm.near_dedup import near_duplicate_groups
from tickframe.llm.packing import pack_documents
from tickframe.llm.quality_classifier import fit_quality_model, score_quality
from tickframe.llm.substring_dedup import remove_repeated_passages
from tickframe.llm.toxicity import build_automaton, fit_toxicity_model, match_words, score_toxicity
from tickframe.llm.words import hash_words

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _sentence(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def _texts() -> dict[int, str | None]:
    """Made up for these tests: prose-like noise with copies, shared passages and odd rows."""
    rng = random.Random(5)
    texts: dict[int, str | None] = {i: _sentence(rng, rng.randint(1, 120)) for i in range(60)}
    passage = _sentence(rng, 30)
    for i in (3, 17, 40):
        texts[i] = f"{texts[i]} {passage}\n{_sentence(rng, 20)}"
    texts[60] = texts[61] = _sentence(rng, 200)
    changed = texts[60].split()
    changed[90] = "Other"
    texts[62] = " ".join(changed)
    return texts | {63: None, 64: "", 65: " \n\t ", 66: "one", 67: "a b a b a b a b a b a b a b a b a b a b", 68: "é ß " * 9, 69: "long " * 30_000}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en" if i % 2 else "de", "made up", 7, "x") for i, t in _texts().items()], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_follow_the_window_rule(docs, empty):
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    first: dict[tuple, int] = {}
    for i, text in sorted(_texts().items()):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                gone.update(range(k, k + 13))
        kept = [w for k, w in enumerate(words) if k not in gone]
        assert (got[i].n_words, got[i].n_removed, WORD.findall(got[i].text or "")) == (len(words), len(gone), kept)
        assert got[i].row == "x"
    assert remove_repeated_passages(empty).count() == 0


def test_near_copies_share_a_group(docs, empty):
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    sets = {}
    for i, text in _texts().items():
        words = WORD.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert group[62] == 60
    assert near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("limits", [(48, 4096), (2, 8)])
def test_pairs_hidden_in_a_large_group_are_found_whatever_the_region_limits(spark, monkeypatch, limits):
    # Made up: all texts share a template, and every second one is a near copy of the one before.
    monkeypatch.setattr(near_dedup, "REGION", limits[0])
    monkeypatch.setattr(near_dedup, "REGION_APART", limits[1])
    rng = random.Random(4)
    template, texts = _sentence(rng, 150), []
    for _ in range(150):
        own = _sentence(rng, 24)
        texts += [f"{template} {own}", f"{template} {own.rsplit(' ', rng.randint(1, 10))[0]} {_sentence(rng, 3)}"]
    words = [t.split() for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in words]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert 100 < len(set(group)) < 250
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicate_groups(docs).collect()} == dict(enumerate(group))


def test_one_id_for_two_texts_keeps_both_whole(spark):
    # Made up: a passage of the first document appears under an id that stands for two texts.
    passage = _sentence(random.Random(8), 30)
    rows = [(1, passage), (2, f"a {passage} b"), (2, "short"), (3, passage), (3, passage), (None, passage)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in got) == [(0, 30, 0), (1, 30, 0), (2, 1, 0), (2, 32, 0), (3, 30, 30), (3, 30, 30)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 80), (80, 80)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {i: 1 for i in range(1, 41)} | {90: 80, 80: 80}


def test_packed_sequences_hold_every_token_once(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    pieces = pack_documents(docs, path, width=64).collect()
    for i, text in _texts().items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.token_ids for p in own), "<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(p.ids_crc32 == zlib.crc32(p.token_ids) and p.length * 4 == len(p.token_ids) for p in own)
    used: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used.get(p.sequence_id, 0)
        used[p.sequence_id] = p.offset + p.length
    assert sorted(used.values())[1:] == [64] * (len(used) - 1)
    assert pack_documents(empty, path).count() == 0


def test_line_rules_count_repeats(docs, empty):
    for r in clean_lines(docs).collect():
        text = _texts()[r.doc_id] or ""
        words = WORD.findall(text)
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        seen = {x: runs.count(x) for x in set(runs)} if len(runs) < 1000 else dict.fromkeys(runs, 2)
        covered = {k + d for k, x in enumerate(runs) if seen[x] > 1 for d in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert not (r.base_failed and r.kept)
    assert clean_lines(empty).count() == 0


def test_menus_fail_and_prose_with_separators_passes(spark):
    menus = ["Home | About | Contact", "Home | About us | Contact us | Log out", "Home · News · Sport", "Shop » Shoes » Running shoes", "Home > Products > Garden tools", "News / World / Europe"]
    prose = [
        "The pipe sign | splits the fields of a record in this format",
        "Use grep | sort | uniq to count how often each of the lines occurs in a file",
        "Yes | no | maybe, they said.",
        "The and/or and the either/or of it",
        "A plain title",
    ]
    rows = spark.createDataFrame([(x,) for x in menus + prose], "line string")
    assert {r.line for r in rows.where(line_fails(F.col("line"))).collect()} == set(menus)


def test_benchmark_items_are_found_in_long_documents(spark, docs, empty):
    texts = _texts()
    items = [(1, " ".join(texts[60].split()[50:90])), (2, texts[5]), (3, _sentence(random.Random(9), 30)), (4, None), (5, ""), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contaminated_pairs(docs, benchmark).collect()}
    assert {(60, 1), (61, 1), (62, 1), (5, 2)} == got
    assert contaminated_pairs(empty, benchmark).count() == 0


def test_language_model_prefers_known_text(docs, empty):
    held = F.col("doc_id") % 2 == 1
    got = {r.doc_id: r for r in score_texts(docs, held, "doc_id").collect()}
    counts: dict[str, int] = {}
    for i, text in _texts().items():
        for w in [*WORD.findall((text or "").lower()), "\n"] if i % 2 == 0 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, text in _texts().items():
        words = [*WORD.findall((text or "").lower()), "\n"]
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got[i].base_score == pytest.approx(base)
    assert got[61].score > got[61].base_score
    assert score_texts(empty, held, "doc_id").count() == 0


def test_what_follows_a_word_adds_up_to_one():
    rng = np.random.default_rng(6)
    pairs = rng.integers(0, 200, (40, 40)) * rng.integers(0, 2, (40, 40))
    counts, totals = pairs.sum(axis=0), pairs.sum(axis=1)
    whole = counts.sum() + language_model.SMOOTHING * (len(counts) + 1)
    for k in range(40):
        known = language_model.probabilities(counts, language_model.level_of(pairs[k]), totals[k], whole)
        unseen = language_model.probabilities(np.zeros(1), np.zeros(1), totals[k], whole)
        assert 1 - language_model.PAIR_SHARE <= known.sum() + unseen[0] <= 1 + 1e-12


def test_every_pair_counts_whether_it_is_frequent_or_not(docs, monkeypatch):
    def scores():
        return {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") % 2 == 1, "doc_id").collect()}

    usual = scores()
    counts: dict[str, int] = {}
    follows: dict[tuple, int] = {}
    totals: dict[int, int] = {}
    texts = {i: ["\n", *WORD.findall((text or "").lower()), "\n"] for i, text in _texts().items()}
    hashes = {w: int(h) for w in {w for t in texts.values() for w in t} - {"\n"} for h in hash_words(pa.array([w]), lower=True).hashes}
    context = {w: h >> (64 - language_model.CONTEXT_BITS) for w, h in (hashes | {"\n": int(language_model.END)}).items()}
    for i, words in texts.items():
        for before, word in zip(words, words[1:]) if i % 2 == 0 else ():
            counts[word] = counts.get(word, 0) + 1
            follows[context[before], word] = follows.get((context[before], word), 0) + 1
            totals[context[before]] = totals.get(context[before], 0) + 1
    whole = sum(counts.values()) + 0.1 * (len(counts) + 1)
    share = language_model.PAIR_SHARE
    for i, words in texts.items():
        want = 0.0
        for before, word in zip(words, words[1:]):
            n = follows.get((context[before], word), 0)
            pair = 2 ** (n.bit_length() - 1) / totals[context[before]] if n else 0
            want += np.log10(share * pair + (1 - share) * (counts.get(word, 0) + 0.1) / whole)
        assert usual[i] == pytest.approx(want)
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 16)
    monkeypatch.setattr(language_model, "FREQUENT_PAIRS", 16)
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 2000)
    assert scores() == pytest.approx(usual)


def test_automaton_accepts_one_edit():
    steps, accepts = build_automaton({"insult": False, "rude": False, "vulgar": True})

    def kind(word: str) -> int:
        raw = np.frombuffer(word.encode(), np.uint8)
        return int(match_words(steps, accepts, raw, np.array([0]), np.array([len(raw)]))[0])

    assert [kind(w) for w in ("insult", "insul", "insullt", "inselt", "i.n.s.u.l.t")] == [2, 1, 1, 1, 2]
    assert [kind(w) for w in ("vulgarity", "rude", "rudy", "inselts", "result", "i")] == [2, 2, 0, 0, 0, 0]
    steps, accepts = build_automaton({"idiot": False, "dämlich": False})
    assert [kind(w) for w in ("idiöt", "damlich", "dämlich", "dömlich", "idööt")] == [1, 1, 2, 1, 0]


def test_classifiers_learn_from_labels(spark, empty):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        bad, poor = i % 4 == 0, i % 5 == 0
        words = _sentence(rng, 60, "abcde" if i % 2 else "vwxyz").split()
        if poor:
            words = [w + "###" for w in words]
        if bad:
            words[10] = words[30] = "horrid"
        rows.append((i, " ".join(words), "one" if i % 2 else "two", int(bad), int(not poor)))
    table = spark.createDataFrame([*rows, (400, None, None, None, None), (401, "12 34", None, 0, 1)], "doc_id long, text string, lang string, toxic int, quality int")
    labels, texts = table.select("doc_id", "toxic", "quality"), table.select("doc_id", "text", "lang")
    toxic = {r.doc_id: r.score for r in score_toxicity(texts, fit_toxicity_model(texts, labels), "doc_id").collect()}
    assert all((toxic[r[0]] >= 0.7) == bool(r[3]) for r in rows) and toxic[400] < 0.3
    good = {r.doc_id: r.score for r in score_quality(texts, fit_quality_model(texts, labels), "doc_id").collect()}
    assert all((good[r[0]] >= 0.3) == bool(r[4]) for r in rows) and 0 <= good[400] <= 1
    model = fit_language_model(texts)
    lang = {r.doc_id: r.lang_pred for r in identify_language(texts, model, "doc_id").collect()}
    assert all(lang[r[0]] == r[2] for r in rows) and lang[400] == lang[401] == "und"
    assert identify_language(empty, model, "doc_id").count() == 0


def test_licence_notices_name_their_family(spark, docs):
    notices = [
        (100, "Some words.\nReleased under the MIT License."),
        (101, "This work is licensed under the GNU General Public License, version 3."),
        (102, "You need a license to drive and permission to park here."),
    ]
    model = fit_licence_model(docs)
    found = licence_notices(spark.createDataFrame(notices, "doc_id long, text string"), model).collect()
    assert {(r.doc_id, r.line, r.family) for r in found} == {(100, 1, "mit"), (101, 0, "gpl")}
    wrapped = [
        (1, "A title\n\n# This work is licensed under a Creative\n# Commons Attribution 4.0 International License."),
        (2, "Released under the MIT License or, as you like, licensed under the Apache License, Version 2.0."),
        (3, "Licensed under the\nGNU Lesser General\nPublic License.\n\nReleased under the MIT License.\nReleased under the MIT License."),
        (4, "Released under\n\nthe MIT\n\nLicense"),
        (5, None),
    ]
    found = licence_notices(spark.createDataFrame(wrapped, "doc_id long, text string"), model).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in found) == [(1, 2, "cc-by"), (2, 0, "apache-2.0"), (2, 0, "mit"), (3, 0, "lgpl"), (3, 4, "mit"), (3, 5, "mit")]


def test_usual_notices_are_found(spark, docs):
    notices = {
        "mit": ["// SPDX-License-Identifier: MIT", "Dieses Programm steht unter der MIT-Lizenz."],
        "gpl": ["This tool is licensed under GPLv3."],
        "agpl": ["Licensed under the GNU Affero General Public License, version 3."],
        "isc": ["Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"],
        "epl": ["This program is made available under the terms of the\nEclipse Public License 2.0"],
        "boost": ["Distributed under the Boost Software License, Version 1.0."],
        "unlicense": ["This is free and unencumbered software released into the public domain."],
        "apache-2.0": ["you may not use this file except in compliance with the License.", "Licensed under the Apache License, Version 2.0"],
    }
    rows = [(f"{family} {k}", f"Some text here.\n\n{text}\n\nMore text.") for family, texts in notices.items() for k, text in enumerate(texts)]
    rows += [("long", "word " * 200_000 + "released under the MIT License"), ("none", "A licence to fish and the permission of the owner are all you need."), ("empty", "")]
    model = fit_licence_model(docs)
    found = licence_notices(spark.createDataFrame(rows, "doc_id string, text string"), model).collect()
    assert {(r.doc_id, r.family) for r in found} == {(i, i.split()[0]) for i, _ in rows[:-3]} | {("long", "mit")}
    assert licence_notices(spark.createDataFrame([], "doc_id string, text string"), model).count() == 0


def test_kept_words_digest(spark, tmp_path):
    from tickframe.llm.jobs import repeated_passages_removed

    spark.createDataFrame([(1, " a\tb \n"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.kept_sha256 for r in repeated_passages_removed(spark, str(tmp_path)).collect()}
    assert got == {1: hashlib.sha256(b"a b").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
