"""Pack documents into fixed-length token sequences by concatenating and cutting.

All token streams are laid end to end and cut every `width` tokens. The place of each
document in that stream comes from two prefix sums: every task numbers the tokens of its own
partition while it tokenizes, and a running total over the partitions' token counts (one row
per partition) shifts them to global offsets. A document that crosses a cut becomes several
pieces, one record per side of each cut. Only the last sequence can be short.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.staging import staged
from tickframe.llm.words import chunks

WIDTH = 1024
END_TOKEN = 0

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, token_ids binary"
)


#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary in the `tokenizers` JSON format, whose ids follow its merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    names = _byte_names()
    ranks = {bytes(names[c] for c in token): n for token, n in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(text: str, tokenizer_path: str) -> list[int]:
    """Token ids of a text. The fast encoder gives up on endless runs of one kind of character
    (a million spaces, say); such a text goes through the slower `tokenizers` library."""
    try:
        return load_encoding(tokenizer_path).encode(text, allowed_special="all")
    except ValueError:
        return _load_tokenizer(tokenizer_path).encode(text, add_special_tokens=False).ids


@functools.lru_cache(maxsize=2)
def _load_tokenizer(path: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(path)


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """doc_id, part, part_start, n_tokens, ids: token streams with their place in the partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in chunks(batches):
            texts = batch.column("text").to_pylist()
            ids = [np.array([*encode(t or "", tokenizer_path), END_TOKEN], dtype="<u4").tobytes() for t in texts]
            counts = np.array([len(x) // 4 for x in ids], dtype=np.int64)
            starts = at + np.cumsum(counts) - counts
            at += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(ids), part, dtype=np.int32)), pa.array(starts), pa.array(counts), pa.array(ids, pa.binary())],
                names=["doc_id", "part", "part_start", "n_tokens", "ids"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, part int, part_start long, n_tokens long, ids binary")


def _cut(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks_of_rows(batches, 500):
            out: list[list] = [[] for _ in range(8)]
            for doc, at, n, ids in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "stream_start", "n_tokens", "ids")), strict=True):
                start = 0
                while start < n:
                    sequence, offset = divmod(at + start, width)
                    length = min(width - offset, n - start)
                    piece = ids[4 * start : 4 * (start + length)]
                    for column, value in zip(out, (doc, start, length, zlib.crc32(piece), n, sequence, offset, piece), strict=True):
                        column.append(value)
                    start += length
            kinds = [pa.int64()] * 7 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, kinds, strict=True)], names=[c.split()[0] for c in PIECE_SCHEMA.split(", ")])

    return run


def chunks_of_rows(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, n):
            yield batch.slice(at, n)


def pack_documents(docs: DataFrame, tokenizer_path: str, width: int = WIDTH) -> DataFrame:
    """One row per piece of a document in a sequence, with the piece's token ids.

    Every document (`doc_id`, `text`) gives its token ids and one end token; a null or empty
    text gives the end token alone. Repeated rows are packed again. Other columns are ignored.
    An empty table gives no pieces. `ids_crc32` is the CRC-32 of the piece's ids as
    little-endian unsigned 32-bit integers, which is also how `token_ids` holds them.
    """
    tokens = staged(tokenize(docs, tokenizer_path))
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    # One row per partition of the input: the running total is a small single-task step.
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    # It may be broadcast: a few bytes per partition, however many rows there are.
    placed = tokens.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("stream_start"), "n_tokens", "ids")
    return placed.mapInArrow(_cut(width), PIECE_SCHEMA)
