"""Document fingerprints by winnowing.

Every k bytes of a text (letters in lower case, white space left out) have a
hash; in each window of consecutive hashes the smallest is chosen, the
rightmost among equals, and kept with its position.  Two texts that share a
passage of ``k + window - 1`` such bytes share a fingerprint hash, and its
positions say where.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.text import BYTE_VALUES, IS_SPACE, LOWER, as_bytes, mix64

#: An odd factor: a k-gram's hash is the sum of its bytes' values times falling powers of it.
FACTOR = 0x9E3779B97F4A7C15 | 3
#: Long texts are fingerprinted piece by piece, so memory does not follow their length.
PIECE = 1 << 20


def gram_hashes(data: np.ndarray, k: int) -> np.ndarray:
    """Rolling hash of every k consecutive bytes, built by doubling the length."""
    done, result, power = 0, None, 1
    span, width = BYTE_VALUES[data], 1
    factor = FACTOR
    while True:
        if k & width:
            n = len(data) - done - width + 1
            result = span[:n].copy() if result is None else result[:n] * np.uint64(factor) + span[done:done + n]
            done += width
        if done == k:
            return mix64(result)
        span = span[:-width] * np.uint64(factor) + span[width:]
        factor = factor * factor % (1 << 64)
        width *= 2


def window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Position of the smallest value of each window, the rightmost among equals."""
    best, covered = np.arange(len(values)), 1
    while covered < min(window, len(values)):
        step = min(covered, window - covered, len(values) - covered)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] <= values[left], right, left)
        covered += step
    return best


def fingerprint(text: bytes, k: int = 12, window: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Chosen hashes and their byte positions in ``text``; a text of under k bytes has one hash of the whole."""
    raw = np.frombuffer(text, dtype=np.uint8)
    places = np.flatnonzero(~IS_SPACE[raw])
    data = LOWER[raw[places]]
    if not len(data):
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    k = min(k, len(data))
    hashes, chosen = [], []
    for start in range(0, max(1, len(data) - k - window + 2), PIECE):
        found = gram_hashes(data[start:start + PIECE + k + window - 2], k)
        at = np.unique(window_minima(found, window))
        hashes.append(found[at])
        chosen.append(at + start)
    at, first = np.unique(np.concatenate(chosen), return_index=True)
    return np.concatenate(hashes)[first], places[at]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared distinct hashes over all distinct hashes of both (1 for two empty fingerprints)."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    total = len(a) + len(b) - shared
    return shared / total if total else 1.0


def digest(hashes: np.ndarray) -> str:
    """A short text that stands for a fingerprint: equal for equal hash sequences."""
    return hashlib.blake2b(hashes.astype("<u8").tobytes(), digest_size=16).hexdigest()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 12, window: int = 12) -> DataFrame:
    """``id, hashes, positions`` of every document; null and blank texts have empty lists."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text, k, window) for text in as_bytes(batch.column(1))]
            yield pa.record_batch(
                [batch.column(0), pa.array([h.view(np.int64) for h, _ in marks], pa.list_(pa.int64())),
                 pa.array([p for _, p in marks], pa.list_(pa.int64()))], names=[id_col, "hashes", "positions"])

    return docs.select(id_col, text_col).mapInArrow(mark, f"`{id_col}` {id_type}, hashes array<bigint>, positions array<bigint>")


def in_id_order(docs: DataFrame, id_col: str, text_col: str, range_bytes: int) -> DataFrame:
    """Documents dealt over sorted id ranges, each range ending with the document that follows it.

    Returns ``_range, _follows, id, text``.  Range limits are ids of the table,
    so a range's follower is the first document of the next one, and the first
    of all follows the last.  Null ids come first, equal ids in order of text.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    size = docs.agg(F.sum(F.octet_length(text_col)).alias("n"), F.min(key).alias("first"), F.count(F.lit(1)).alias("rows")).first()
    if not size["rows"]:
        return docs.select(F.lit(0).alias("_range"), F.lit(False).alias("_follows"), key.alias(id_col), text_col)
    parts = max(1, (size["n"] or 0) // range_bytes)
    cuts = docs.select(key.alias("k")).approxQuantile("k", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    # Quantiles come as doubles; the smallest id at or above each is an id of the table.
    starts = sorted({size["first"], *_ids_from(docs.select(key.alias("k")), sorted(set(cuts)))})
    n = len(starts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = np.array(starts, dtype=np.int64)
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            at = np.searchsorted(limits, ids, side="right") - 1
            first = np.flatnonzero(limits[at] == ids)
            rows = np.concatenate([np.arange(len(ids)), first])
            yield pa.record_batch(
                [pa.array(np.concatenate([at, (at[first] - 1) % n]), pa.int32()), pa.array(np.arange(len(rows)) >= len(ids)),
                 *batch.take(pa.array(rows)).columns], names=["_range", "_follows", *batch.schema.names])

    dealt = docs.select(key.alias(id_col), text_col).mapInArrow(deal, f"_range int, _follows boolean, `{id_col}` bigint, `{text_col}` string")
    return dealt.repartitionById(n, F.col("_range")).sortWithinPartitions("_follows", id_col, text_col)


def _ids_from(keys: DataFrame, cuts: list[float]) -> list[int]:
    """The smallest key of each stretch between two ``cuts``: at most one a stretch."""
    if not cuts:
        return []

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, int] = {}
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            at = np.searchsorted(np.array(cuts), ids.astype(np.float64), side="right")
            order = np.lexsort((ids, at))
            stretch, first = np.unique(at[order], return_index=True)
            for s, i in zip(stretch.tolist(), ids[order][first].tolist()):
                found[s] = min(i, found.get(s, i))
        yield pa.record_batch([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())], names=["s", "k"])

    return [r["k"] for r in keys.mapInArrow(least, "s bigint, k bigint").groupBy("s").agg(F.min("k").alias("k")).collect()]


def compare_edited(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", k: int = 12, window: int = 12, range_bytes: int = 32 << 20,
) -> DataFrame:
    """How much of a document's fingerprint survives an edit, and how much chance likeness there is.

    The edited text replaces the last quarter of the characters by as many from
    the start of the next document by id.  One row per document; null texts are
    empty, and a lone document is followed by itself.
    """
    schema = (f"`{id_col}` bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0].strip("`") for f in schema.split(", ")]
        held = None
        rows: list[tuple] = []
        ended = False
        for batch in batches:
            for follows, doc_id, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                if ended:
                    break
                text = text or ""
                marks = fingerprint(text.encode(), k, window)[0]
                if held is not None:
                    own_id, own, own_marks = held
                    cut = len(own) // 4
                    edited = (own[:len(own) - cut] + text[:cut]).encode()
                    edited_marks = fingerprint(edited, k, window)[0]
                    rows.append((own_id, len(own), hashlib.sha256(edited).hexdigest(), digest(own_marks), digest(edited_marks),
                                 likeness(own_marks, edited_marks), likeness(own_marks, marks)))
                held, ended = (doc_id, text, marks), follows
            yield pa.record_batch([pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (
                pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())], names=names)
            rows = []

    ordered = in_id_order(docs, id_col, text_col, range_bytes)
    compared = ordered.mapInArrow(compare, schema)
    return compared.withColumn(id_col, F.when(F.col(id_col) != -(1 << 63), F.col(id_col)))
