"""Quality of whole texts by naive-Bayes-scaled features and a linear hinge-loss model.

Words are described by their shape: letter case, marks at the end, length, and whether the
word before is the same. One to three shapes in a row are an n-gram; a text is the set of its
n-grams. Each n-gram's indicator is scaled by the log ratio of its smoothed counts in good and
poor texts, and a linear support vector machine is fitted to the scaled indicators by dual
coordinate descent. A sigmoid turns margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.logistic import fit_sigmoid, probability
from tickframe.llm.words import chunks, hash_words, mix, text_bytes

BUCKETS = 1 << 15
#: Labelled texts used for training; the ones with the smallest hashed ids are taken.
SAMPLE = 8000
PENALTY = 0.1
PASSES = 20
SMOOTHING = 1.0

_CLASS = np.full(256, 3, dtype=np.uint8)  # 0 lower, 1 upper, 2 digit, 3 other mark, 4 non-ASCII
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 4


class QualityModel(NamedTuple):
    """Weight of each n-gram bucket, and the sigmoid from margins to probabilities."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def shape_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram buckets of each text, concatenated, and each text's offset."""
    raw, _ = text_bytes(texts)
    words = hash_words(texts)
    n = len(words.hashes)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    first, last = raw[words.starts], raw[words.ends - 1]
    before_last = raw[np.maximum(words.ends - 2, words.starts)]
    length = np.minimum(words.ends - words.starts, 24) // 6
    same = np.zeros(n, dtype=np.int64)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.first[:-1][words.counts() > 0]] = 0
    marks = np.where(_CLASS[last] == 3, last, 0).astype(np.int64)
    shape = _CLASS[first].astype(np.int64) + 5 * _CLASS[before_last] + 25 * length + 125 * same + 250 * marks
    text = words.text_of_word()
    codes, owners = [], []
    gram = np.zeros(n, dtype=np.uint64)
    for size in (1, 2, 3):
        m = n - size + 1
        if m <= 0:
            break
        gram = gram[:m] * np.uint64(1_000_003) + shape[size - 1 :].astype(np.uint64) + np.uint64(size)
        inside = text[:m] == text[size - 1 :]
        codes.append(mix(gram)[inside] % np.uint64(BUCKETS))
        owners.append(text[:m][inside])
    both = np.unique(np.concatenate(owners) * BUCKETS + np.concatenate(codes).astype(np.int64))
    return both % BUCKETS, np.searchsorted(both, np.arange(len(texts) + 1) * BUCKETS)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        codes, first = shape_ngrams(batch.column("text"))
        sets = [codes[a:b].astype("<i4").tobytes() for a, b in zip(first, first[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(sets, pa.binary())], names=["label", "ngrams"])


def _descend(rows: list[np.ndarray], signs: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Weights of the L2-regularised squared-hinge machine, by dual coordinate descent."""
    weights, alpha = np.zeros(BUCKETS + 1), np.zeros(len(rows))
    values = [np.append(scale[r], 1.0) for r in rows]
    places = [np.append(r, BUCKETS) for r in rows]
    # The rarer class weighs more, so that both count equally.
    share = np.where(signs > 0, (signs < 0).mean(), (signs > 0).mean())
    cost = np.maximum(PENALTY * 2 * share, 1e-6)
    norms = np.array([v @ v for v in values]) + 1 / (2 * cost)
    rng = np.random.default_rng(3)
    for _ in range(PASSES):
        for i in rng.permutation(len(rows)):
            slope = signs[i] * (weights[places[i]] @ values[i]) - 1 + alpha[i] / (2 * cost[i])
            new = max(0.0, alpha[i] - slope / norms[i])
            if new != alpha[i]:
                weights[places[i]] += (new - alpha[i]) * signs[i] * values[i]
                alpha[i] = new
    return weights


def fit_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Train on the texts of up to `sample` labelled documents (1 good, 0 poor).

    Rows with a null id or label are skipped, as are labels without a document. Without
    labels of both kinds every text scores one half.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64(F.col("doc_id").cast("string")), "doc_id").limit(sample)
    # At most `sample` small rows: broadcast at any size of the corpus.
    rows = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").select("label", "text")
    found = rows.mapInArrow(_features, "label int, ngrams binary").orderBy(F.xxhash64("ngrams"), "label").limit(sample).collect()
    truth = np.array([r.label == 1 for r in found], dtype=bool)
    if truth.all() or not truth.any():
        return QualityModel(np.zeros(BUCKETS), 0.0, 1.0, 0.0)
    sets = [np.frombuffer(r.ngrams, "<i4") for r in found]
    counts = np.full((2, BUCKETS), SMOOTHING)
    for s, good in zip(sets, truth, strict=True):
        counts[int(good), s] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs = np.where(truth, 1.0, -1.0)
    part = np.random.default_rng(4).random(len(sets)) < 0.2
    if len(set(truth[part])) == 2 and len(set(truth[~part])) == 2:
        trial = _descend([s for s, p in zip(sets, part, strict=True) if not p], signs[~part], ratio)
        margins = np.array([trial[s] @ ratio[s] + trial[-1] for s, p in zip(sets, part, strict=True) if p])
        slope, offset = fit_sigmoid(margins, truth[part])
    else:
        slope, offset = 1.0, 0.0
    weights = _descend(sets, signs, ratio)
    return QualityModel(weights[:-1] * ratio, float(weights[-1]), slope, offset)


def _score(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            codes, first = shape_ngrams(batch.column("text"))
            total = np.concatenate(([0.0], np.cumsum(model.weights[codes])))
            margin = total[first[1:]] - total[first[:-1]] + model.bias
            score = probability(model.slope * margin + model.offset)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(score)], names=["key", "score"])

    return run


def score_quality(docs: DataFrame, model: QualityModel, *keep: Column | str) -> DataFrame:
    """The `keep` columns and the probability that each row's `text` is good.

    Null and empty texts have no n-grams and get the score of the model's bias. Repeated rows
    get equal scores, and an empty table gives an empty one.
    """
    rows = docs.select(F.struct(*keep).alias("key"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(_score(model), f"key {kind}, score double").select("key.*", "score")
