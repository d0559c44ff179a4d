"""Drawing documents that resemble a target, by importance resampling.

Every run of one to three words falls into one of 10,000 buckets.  A bucket's
gain says how much more often the target's runs fall there than the corpus's,
and a document's weight is the sum of the gains of its runs.

The sum is taken bit by bit.  A document's bucket counts are cut into planes:
plane j has a bit for each bucket, set if its count has bit j.  So are the
gains, with one more plane for their sign.  The bits that a plane of counts and
a plane of gains have in common, times the power of two that both stand for,
add up to the weight, exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.llm.tables import stored
from finmart.llm.text import as_bytes, term_lists

BUCKETS = 10_000
LONGEST = 3
#: Buckets rounded up to whole 64-bit words.
WIDTH = -(-BUCKETS // 64) * 64
#: Documents whose planes are made at once.
TOGETHER = 128


def _zero_byte_shifts(most: int) -> np.ndarray:
    """What 0 to ``most`` zero bytes make of each byte of a CRC-32, by its place in the checksum."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (one >> 1)
    steps = [np.arange(256, dtype=np.uint32)[None] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(most):
        steps.append((steps[-1] >> 8) ^ one[steps[-1] & 255])
    return np.stack(steps).ravel()


MOST = 63
SHIFTS = _zero_byte_shifts(MOST)


def continued(sums: np.ndarray, following: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of texts with the given ``sums``, each followed by a text of known checksum and length."""
    sums, left = sums.copy(), lengths.copy()
    rows = np.arange(len(sums))
    while len(rows):
        step, x = np.minimum(left[rows], MOST), sums[rows]
        at = step * 1024
        sums[rows] = SHIFTS[at + (x & 255)] ^ SHIFTS[at + 256 + (x >> 8 & 255)] ^ SHIFTS[at + 512 + (x >> 16 & 255)] ^ SHIFTS[at + 768 + (x >> 24)]
        left[rows] -= step
        rows = rows[left[rows] > 0]
    return sums ^ following


class Runs(NamedTuple):
    """Number of the text that each word and each run of words is in, and each run's bucket."""

    words_of: np.ndarray
    runs_of: np.ndarray
    buckets: np.ndarray


def _runs(words: list[bytes], texts: np.ndarray, old: int) -> Runs:
    """All runs that end after the first ``old`` words; their checksums follow from those one word shorter."""
    sums = np.fromiter(map(crc32, words), dtype=np.uint32, count=len(words))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    spaced = continued(np.full(len(words), crc32(b" "), dtype=np.uint32), sums, lengths)
    found, of = [sums[old:]], [texts[old:]]
    for more in range(1, min(LONGEST, len(words))):
        sums = continued(sums[:-1], spaced[more:], lengths[more:] + 1)
        whole = texts[more:] == texts[:-more]
        whole[:max(0, old - more)] = False
        found.append(sums[whole])
        of.append(texts[more:][whole])
    return Runs(texts[old:], np.concatenate(of), np.concatenate(found).astype(np.int64) % BUCKETS)


def runs_in(texts: list[bytes], together: int = 1 << 16) -> Iterator[Runs]:
    """Runs of up to ``LONGEST`` words in all texts, from about ``together`` words at a time."""
    words, of, old = [], [], 0
    for i, text in enumerate(texts):
        for terms in term_lists(text):
            words += terms
            of.append(np.full(len(terms), i))
            if len(words) - old >= together:
                numbers = np.concatenate(of)
                yield _runs(words, numbers, old)
                # Runs may go on from the last words.
                words, of = words[1 - LONGEST:], [numbers[1 - LONGEST:]]
                old = len(words)
    if len(words) > old:
        yield _runs(words, np.concatenate(of), old)


def bucket_totals(texts: DataFrame, text_col: str) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for runs in runs_in(as_bytes(batch.column(0))):
                total += np.bincount(runs.buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    sums = texts.select(text_col).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, dtype=np.int64)
    for row in sums.collect():  # one row per bucket
        totals[row.bucket] = row.n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed shares in the target and the corpus, rounded down."""
    s_all, t_all = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def plane(values: np.ndarray, bit: int) -> np.ndarray:
    """One bit of each of ``WIDTH`` values a row, in 64-bit words."""
    small = values.astype(np.uint8) & np.uint8(1 << bit) if bit < 8 else (values >> bit & 1).astype(np.uint8)
    return np.packbits(small, axis=-1).view(np.uint64)


def sliced_sums(counts: np.ndarray, gain: np.ndarray) -> np.ndarray:
    """``counts @ gain`` for rows of ``WIDTH`` counts, by the bits that their planes share."""
    gain = np.pad(gain, (0, WIDTH - len(gain)))
    depth = int(np.abs(gain).max()).bit_length() + 1
    gain_planes = np.stack([plane(gain, k) for k in range(depth)])
    # In two's complement the highest plane counts as negative.
    worth = np.array([1 << k for k in range(depth - 1)] + [-(1 << depth - 1)], dtype=np.int64)
    sums, highest = np.zeros(len(counts), dtype=np.int64), counts.max(axis=1, initial=0)
    for j in range(int(highest.max(initial=0)).bit_length()):
        # Few documents have counts that reach the higher planes.
        rows = np.flatnonzero(highest >> j)
        shared = np.bitwise_count(plane(counts[rows], j)[:, None] & gain_planes).sum(axis=-1, dtype=np.int64)
        sums[rows] += (shared @ worth) << j
    return sums


def luck(seed: int, key: object) -> int:
    """A draw from the Gumbel distribution, in thousandths, that depends on seed and key only."""
    h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def weigh(docs: DataFrame, gain: np.ndarray, id_col: str, text_col: str, seed: int) -> DataFrame:
    """``id, n_words, n_features, weight, score`` of every document."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_bytes(batch.column(1))
            for start in range(0, len(texts), TOGETHER):
                chosen = texts[start:start + TOGETHER]
                counts = np.zeros((len(chosen), WIDTH), dtype=np.uint32)
                words = np.zeros(len(chosen), dtype=np.int64)
                for runs in runs_in(chosen):
                    words += np.bincount(runs.words_of, minlength=len(chosen))
                    counts += np.bincount(runs.runs_of * WIDTH + runs.buckets, minlength=counts.size).astype(np.uint32).reshape(counts.shape)
                ids = batch.column(0).slice(start, len(chosen))
                weights = sliced_sums(counts, gain)
                scores = weights + np.array([luck(seed, i) for i in ids.to_pylist()], dtype=np.int64)
                yield pa.record_batch(
                    [ids, pa.array(words), pa.array(counts.sum(axis=1, dtype=np.int64)), pa.array(weights), pa.array(scores)],
                    names=[id_col, "n_words", "n_features", "weight", "score"])

    return docs.select(id_col, text_col).mapInArrow(
        judge, f"`{id_col}` {id_type}, n_words bigint, n_features bigint, weight bigint, score bigint")


def resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
    percent: int = 5, min_words: int = 20, seed: int = 42,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, the likelier the more they resemble ``target``.

    Returns ``id, n_words, n_features, weight, score, rank`` of every document;
    rank is null where it isn't drawn.  Equal scores go to the smaller id, and
    missing ids come last.  Null texts have no words and weight 0.  Repeated rows
    score alike and are ranked one after the other.  An empty target prefers
    rare runs of words; without documents the result is empty.
    """
    gain = gains(bucket_totals(docs, text_col), bucket_totals(target, target_col))
    scored = stored(weigh(docs, gain, id_col, text_col, seed), "weights")
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    order = [enough.desc(), F.desc("score"), F.asc_nulls_last(id_col)]
    # A stored row keeps its place: the number of its part, and of the row in it.
    placed = stored(
        scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()), "ranking")
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    rank = F.col("_start") + F.col("_place") - F.shiftleft("_part", 33) + 1
    return placed.join(F.broadcast(starts), part == F.col("_part")).select(
        id_col, "n_words", "n_features", "weight", "score", F.when(enough & (rank <= drawn), rank).alias("rank"))
