"""Toxicity of whole texts from a learned lexicon matched within one edit.

The lexicon holds words and word beginnings that labelled toxic texts use far more often than
others. Its Levenshtein automata are intersected with the lexicon's trie once, which gives one
deterministic automaton over letters: it accepts every spelling of a term with at most one
letter changed, added or missing behind the first; short terms must be spelled exactly. Tasks run it over all words of a chunk at the same time,
letter by letter, and most words leave it after a few letters.

Every match is read in its context: other matches close by speak for abuse; quotation marks or
a word of reporting next to it speak for quotation. A logistic model over these counts, fitted
on the same labelled sample, gives the text's score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.logistic import fit_logistic, probability
from tickframe.llm.words import chunks, hash_words, text_bytes

#: Labelled texts used for training; the ones with the smallest hashed ids are taken.
SAMPLE = 8000
#: A term is learned if this many toxic texts, and this share of them, have it, and if it is
#: this much likelier there than in clean texts.
MIN_TEXTS = 4
MIN_SHARE = 0.015
MIN_RATIO = 25.0
STEMS = range(4, 8)
#: Shorter terms must match exactly: one edit would turn them into ordinary words.
EXACT_BELOW = 5
WINDOW = 8

_QUOTES = frozenset(b"\"'`") | {0xAB, 0xBB, 0x9C, 0x9D, 0x9E}
#: Verbs and nouns that introduce someone else's words, in the four languages handled.
REPORTING = ("said", "says", "quote", "quoted", "wrote", "called", "sagte", "zitat", "nannte", "schrieb", "dit", "citation", "dijo", "cita")

_LETTER = np.zeros(256, dtype=np.uint8)
_LETTER[97:123] = np.arange(1, 27)
_LETTER[65:91] = np.arange(1, 27)
_LETTER[48:58] = np.arange(27, 37)
# Beyond ASCII, the first byte of a character is skipped and the last tells letters apart, so
# that an accented letter is one letter.
_LETTER[128:192] = np.arange(37, 101)
ALPHABET = 101


class ToxicityModel(NamedTuple):
    """The spelling automaton, the weight of each kind of evidence, and the lexicon."""

    steps: np.ndarray  # state x letter -> state; 0 is dead
    accepts: np.ndarray  # 0 no, 1 misspelled, 2 exact
    weights: np.ndarray
    terms: list[str]


def _codes(word: str) -> tuple[int, ...]:
    return tuple(int(c) for c in _LETTER[np.frombuffer(word.encode(), np.uint8)] if c)


def build_automaton(terms: dict[str, bool]) -> tuple[np.ndarray, np.ndarray]:
    """One automaton for all spellings of the terms within one edit.

    `terms` maps each term to whether it is a beginning, which any ending may follow.
    """
    children: list[dict[int, int]] = [{}]
    ends: dict[int, tuple[bool, bool]] = {}
    fuzzy = [False]
    for term, stem in terms.items():
        node, letters = 0, _codes(term)
        for c in letters:
            if c not in children[node]:
                children.append({})
                fuzzy.append(False)
                children[node][c] = len(children) - 1
            node = children[node][c]
            fuzzy[node] = fuzzy[node] or len(term) >= EXACT_BELOW
        whole, start = ends.get(node, (False, False))
        ends[node] = (whole or not stem, start or stem)

    def closure(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add the states reached by leaving out one letter of a term."""
        more = {(n, 1) for s, e in states if e == 0 and s for n in children[s].values() if fuzzy[n]}
        exact = {s for s, e in states if e == 0}
        return frozenset((s, e) for s, e in states | more if e == 0 or s not in exact)

    def step(states: frozenset[tuple[int, int]], letter: int) -> frozenset[tuple[int, int]]:
        out = set()
        for s, e in states:
            if letter in children[s]:
                out.add((children[s][letter], e))
            # The first letter must be right, which keeps ordinary words out.
            if e == 0 and s:
                if fuzzy[s]:
                    out.add((s, 1))
                out.update((n, 1) for n in children[s].values() if fuzzy[n])
        return closure(out)

    done = {frozenset(): 0}
    begin = closure({(0, 0)})
    rows, kinds, queue = [np.zeros(ALPHABET, np.int32)], [0], [begin]
    done[begin] = 1

    def kind_of(states: frozenset[tuple[int, int]]) -> tuple[int, bool]:
        best, kept = 0, False
        for s, e in states:
            whole, stem = ends.get(s, (False, False))
            if whole or stem:
                best = max(best, 2 - e)
                kept = kept or (stem and e == 0)
        return best, kept

    rows.append(np.zeros(ALPHABET, np.int32))
    kinds.append(0)
    sink = len(rows)  # after a whole beginning, any ending matches
    rows.append(np.full(ALPHABET, sink, np.int32))
    kinds.append(2)
    letters = sorted({c for n in children for c in n})
    while queue:
        states = queue.pop()
        row = rows[done[states]]
        other = step(states, -1)
        for letter in [-1, *letters]:
            after = other if letter < 0 else step(states, letter)
            if after not in done:
                kind, kept = kind_of(after)
                if kept:
                    done[after] = sink
                else:
                    done[after] = len(rows)
                    rows.append(np.zeros(ALPHABET, np.int32))
                    kinds.append(kind)
                    queue.append(after)
            if letter < 0:
                row[1:] = done[after]
            else:
                row[letter] = done[after]
    return np.stack(rows), np.array(kinds, dtype=np.int8)


def match_words(steps: np.ndarray, accepts: np.ndarray, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word 2 if it spells a term exactly, 1 within one edit, else 0.

    Punctuation inside or around a word is skipped, so that marks do not hide a term.
    """
    out = np.zeros(len(starts), dtype=np.int8)
    alive, state, at = np.arange(len(starts)), np.ones(len(starts), np.int32), starts.copy()
    while len(alive):
        letter = _LETTER[raw[at]]
        state = np.where(letter > 0, steps[state, letter], state)
        at = at + 1
        over = at >= ends[alive]
        out[alive[over]] = accepts[state[over]]
        go = ~over & (state > 0)
        alive, state, at = alive[go], state[go], at[go]
    return out


def _nearby(flags: np.ndarray, text: np.ndarray, at: np.ndarray, reach: int) -> np.ndarray:
    """How many flagged words lie within `reach` words of each place, in the same text."""
    total = np.concatenate(([0], np.cumsum(flags)))
    low = np.maximum(at - reach, np.searchsorted(text, text[at], side="left"))
    high = np.minimum(at + reach + 1, np.searchsorted(text, text[at], side="right"))
    return total[high] - total[low]


def _evidence(texts: pa.Array, steps: np.ndarray, accepts: np.ndarray) -> np.ndarray:
    """Per text: matches, exact ones, ones near others, quoted ones (log scale), and any match."""
    raw, _ = text_bytes(texts)
    words = hash_words(texts, lower=True)
    out = np.zeros((len(texts), 5))
    if not len(words.hashes):
        return out
    kind = match_words(steps, accepts, raw, words.starts, words.ends)
    hits = np.flatnonzero(kind)
    if not len(hits):
        return out
    text = words.text_of_word()
    quote = np.zeros(256, dtype=bool)
    quote[list(_QUOTES)] = True
    reporting = np.isin(words.hashes, hash_words(pa.array([" ".join(REPORTING)]), lower=True).hashes)
    marks = quote[raw[words.starts]] | quote[raw[words.ends - 1]] | reporting
    quoted = _nearby(marks, text, hits, 3) > 0
    close = _nearby(kind > 0, text, hits, WINDOW) > 1
    for k, flag in enumerate((np.ones(len(hits)), kind[hits] == 2, close, quoted)):
        out[:, k] = np.log1p(np.bincount(text[hits], weights=flag, minlength=len(texts)))
    out[:, 4] = out[:, 0] > 0
    return out


def _vocabulary(text: str | None) -> set[str]:
    """The words of a text without marks, and their beginnings (with a trailing `*`)."""
    words = {w.strip(".,;:!?\"'()#$%&*|").lower() for w in set((text or "").split())}
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts per term and label in this partition."""
    found: dict[int, Counter[str]] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text"), strict=True):
            found[label].update(_vocabulary(text.as_py()))
    for label, counter in found.items():
        terms = list(counter)
        for at in range(0, len(terms), 20_000):
            part = terms[at : at + 20_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([label] * len(part), pa.int32()), pa.array([counter[t] for t in part], pa.int64())], names=["term", "label", "n"])


def _learn_terms(rows: DataFrame) -> dict[str, bool]:
    """Terms that mark toxic texts; a beginning replaces the words that have it."""
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return {}
    # Copies of one text would make all its words look like terms.
    counts = rows.dropDuplicates(["text"]).mapInArrow(_counts, "term string, label int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean"),
    )
    ratio = (F.col("toxic") / sizes[1]) / ((F.col("clean") + 0.5) / sizes[0])
    # The sample is bounded, and each term needs its share of it: some hundred rows.
    best = counts.where((F.col("toxic") >= max(MIN_TEXTS, MIN_SHARE * sizes[1])) & (ratio >= MIN_RATIO)).orderBy(F.desc("toxic"), "clean", F.length("term"), "term").collect()
    terms: dict[str, bool] = {}
    # Among beginnings with about the same texts, the longest is the most specific.
    for r in sorted(best, key=lambda r: (-round(10 * np.log(r.toxic)), -len(r.term), r.term)):
        term, stem = r.term.rstrip("*"), r.term.endswith("*")
        if len(term) < 3 or any(s and (term.startswith(t) or t.startswith(term)) for t, s in terms.items()):
            continue
        # A beginning stands for a family only if it has clearly more texts than any one word.
        if stem and any(o.term.startswith(term) and not o.term.endswith("*") and o.toxic > 0.6 * r.toxic for o in best):
            continue
        terms[term] = stem
    return terms


def _labelled_evidence(steps: np.ndarray, accepts: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = _evidence(batch.column("text"), steps, accepts)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found.tolist(), pa.list_(pa.float64()))], names=["label", "evidence"])

    return run


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Learn the lexicon and the context weights from up to `sample` labelled documents.

    Rows with a null id or label are skipped, as are labels without a document. Without toxic
    and clean labels the lexicon is empty and every text scores low.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(sample)
    # At most `sample` small rows: broadcast at any size of the corpus.
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("label", "text").repartition(12)
    terms = _learn_terms(rows)
    steps, accepts = build_automaton(terms)
    found = rows.mapInArrow(_labelled_evidence(steps, accepts), "label int, evidence array<double>").orderBy(*["evidence", "label"]).limit(sample).collect() if terms else []
    weights = np.array([0.0, 0.0, 0.0, 0.0, 0.0, -4.0])
    if found:
        x = np.array([[*r.evidence, 1.0] for r in found])
        y = np.array([float(r.label) for r in found])
        weights = fit_logistic(x, y)
    return ToxicityModel(steps, accepts, weights, sorted(terms))


def _score(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = _evidence(batch.column("text"), model.steps, model.accepts)
            score = probability(found @ model.weights[:-1] + model.weights[-1])
            matches = np.round(np.expm1(found[:, 0])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(score), pa.array(matches)], names=["key", "score", "n_matches"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, *keep: Column | str) -> DataFrame:
    """The `keep` columns with the probability that each row's `text` is toxic, and its matches.

    Null and empty texts have no matches and get the lowest score. Repeated rows get equal
    scores, and an empty table gives an empty one.
    """
    rows = docs.select(F.struct(*keep).alias("key"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(_score(model), f"key {kind}, score double, n_matches long").select("key.*", "score", "n_matches")
