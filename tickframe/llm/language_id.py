"""Language of whole texts from averaged hashed subword embeddings.

Every run of four bytes, letters folded to lower case, picks one of `BUCKETS` embeddings; a
text is the average of its embeddings, and a linear softmax maps it to a language. Embeddings
and softmax are trained together by stochastic gradient descent in numpy on a bounded sample
of labelled texts. A part of the sample is held back to calibrate the scores (one temperature)
and to find the score under which a prediction should be rejected.

For prediction the two layers fold into one table of language weights per subword, so a text
costs one table look-up per byte.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.words import chunks, text_bytes

BUCKETS = 1 << 14
DIMENSIONS = 12
EPOCHS = 6
RATE = 0.5
#: Labelled texts used for training; the ones with the smallest hashed ids are taken.
SAMPLE = 4000
#: Share of confident predictions that calibration wants right.
PRECISION = 0.95
UNKNOWN = "und"

#: What may be a letter: word characters that are no decimal digits (some are numbers, as ½).
_MAYBE_LETTER = re.compile(r"[^\W\d_]")
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[*range(9, 14), 0x20]] = 0x20


class LanguageModel(NamedTuple):
    """Weights per subword and language, the score temperature and the rejection score."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every four-byte run (runs never cross texts) and each text's first run."""
    raw, offsets = text_bytes(texts)
    folded = _FOLD[raw]
    if len(folded) < 4:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    codes = folded[:-3] | (folded[1:-2] << 8) | (folded[2:-1] << 16) | (folded[3:] << 24)
    codes *= np.uint32(0x9E3779B1)
    inside = np.ones(len(codes), dtype=bool)
    for back in (1, 2, 3):
        edge = offsets[1:-1] - back
        inside[edge[(edge >= 0) & (edge < len(codes))]] = False
    at = np.flatnonzero(inside)
    return (codes[at] >> np.uint32(18)).astype(np.int64), np.searchsorted(at, offsets)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Share of each subword bucket in a text, as sparse arrays."""
    for batch in chunks(batches):
        codes, first = subwords(batch.column("text"))
        ids, shares = [], []
        for a, b in zip(first, first[1:], strict=False):
            found, n = np.unique(codes[a:b], return_counts=True)
            ids.append(found.astype("<i4").tobytes())
            shares.append((n / max(1, b - a)).astype("<f4").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(ids, pa.binary()), pa.array(shares, pa.binary())], names=["label", "ids", "shares"])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_language_model(docs: DataFrame, language: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Train on `sample` rows that have a text and a language; rows with nulls are skipped."""
    rows = docs.where(F.col(language).isNotNull() & F.col("text").isNotNull())
    chosen = rows.select("doc_id", F.xxhash64(F.col("doc_id").cast("string")).alias("h")).orderBy("h", "doc_id").limit(sample).select("doc_id")
    # At most `sample` ids: small enough to broadcast at any size of the corpus.
    picked = rows.join(F.broadcast(chosen), "doc_id", "left_semi").select(F.col(language).cast("string").alias("label"), F.col("text").cast("string"))
    found = picked.mapInArrow(_profiles, "label string, ids binary, shares binary").orderBy(F.xxhash64("ids"), "label").limit(sample).collect()
    if not found:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 0.0)
    languages = sorted({r.label for r in found})
    ids = [np.frombuffer(r.ids, "<i4") for r in found]
    shares = [np.frombuffer(r.shares, "<f4") for r in found]
    truth = np.array([languages.index(r.label) for r in found])
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.3, (BUCKETS, DIMENSIONS)).astype(np.float32)
    linear, bias = np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages))
    order = rng.permutation(len(found))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    steps, step = EPOCHS * max(1, len(used)), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(used):
            rate = RATE * (1 - step / steps) + 0.01
            step += 1
            hidden = shares[i] @ vectors[ids[i]]
            error = _softmax(hidden @ linear + bias)
            error[truth[i]] -= 1
            back = linear @ error
            linear -= (rate * np.outer(hidden, error)).astype(np.float32)
            bias -= rate * 0.1 * error
            # Shares are small; scaling by their norm keeps the steps of rare subwords useful.
            vectors[ids[i]] -= (rate * 20 * np.outer(shares[i], back)).astype(np.float32)
    weights = (vectors @ linear).astype(np.float32)
    test = held if len(held) else used
    logits = np.stack([shares[i] @ weights[ids[i]] for i in test]) + bias
    loss = {t: -np.log(_softmax(logits / t)[np.arange(len(test)), truth[test]] + 1e-12).mean() for t in np.geomspace(0.05, 5, 25)}
    temperature = float(min(loss, key=loss.get))
    scores = _softmax(logits / temperature)
    best, right = scores.max(axis=1), scores.argmax(axis=1) == truth[test]
    down = np.argsort(-best)
    good = np.flatnonzero(np.cumsum(right[down]) >= PRECISION * np.arange(1, len(down) + 1))
    return LanguageModel(languages, weights, bias, temperature, float(best[down][good[-1]]) if len(good) else 1.0)


def has_letter(text: str | None) -> bool:
    """Whether any character of the text is a letter of some script."""
    return any(m.group().isalpha() for m in _MAYBE_LETTER.finditer(text or ""))


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            codes, first = subwords(batch.column("text"))
            counts = np.diff(first)
            logits = np.zeros((batch.num_rows, len(model.languages)))
            full = np.flatnonzero(counts)
            for k in range(len(model.languages)) if len(full) else []:
                logits[full, k] = np.add.reduceat(model.weights[:, k][codes], first[full], dtype=np.float64) / counts[full]
            scores = _softmax((logits + model.bias) / model.temperature)
            best = scores.argmax(axis=1)
            letters = np.array([has_letter(t) for t in batch.column("text").to_pylist()], dtype=bool)
            score = np.where(letters, scores.max(axis=1), 0.0)
            names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(names, pa.string()), pa.array(score), pa.array(letters & (score >= model.reject_below))],
                names=["key", "lang_pred", "score", "confident"],
            )

    return run


def identify_language(docs: DataFrame, model: LanguageModel, *keep: Column | str) -> DataFrame:
    """The `keep` columns with lang_pred, score (0 to 1) and confident for each row's `text`.

    Null texts and texts without a letter are `und` with score 0. `confident` is false where
    the calibrated score is too low to trust. Repeated rows get equal results, and an empty
    table gives an empty one.
    """
    rows = docs.select(F.struct(*keep).alias("key"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(_predict(model), f"key {kind}, lang_pred string, score double, confident boolean").select("key.*", "lang_pred", "score", "confident")
