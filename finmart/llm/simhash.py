"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles.  Two fingerprints within two bits of each other differ in at
most two of their eight bytes, so they share at least six bytes in place.  The
index therefore has a list for every six places and the bytes there: a pair
meets in a list exactly when its tally of shared bytes reaches the minimum.
Members of a list differ in two bytes only and are verified by their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.components import components
from finmart.llm.tables import stored
from finmart.llm.text import as_bytes

PLACES = 8
MAX_BITS = 2
HASH_SEED = 42
#: Shingles voting at once; bounds memory for very long texts.
VOTERS = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text's lower-cased words; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    votes = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_digest
    spans = list(zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist()))
    for i in range(0, n, VOTERS):
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans[i:i + VOTERS]])
        votes += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id, fingerprint`` (as a signed 64-bit number) of every document."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(text, shingle) for text in as_bytes(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(marks, pa.int64())], names=[id_col, "fingerprint"])

    return docs.select(id_col, text_col).mapInArrow(mark, f"`{id_col}` {id_type}, fingerprint bigint")


def _near(members: np.ndarray) -> np.ndarray:
    """Links that join all members within two bits: they have a value within one bit of both in common.

    Each such value links its neighbours in a row, so the links grow with the
    number of members, not with the number of pairs.
    """
    free = int(np.bitwise_or.reduce(members ^ members[0]))
    flips = np.array([0] + [1 << b for b in range(64) if free >> b & 1], dtype=np.uint64)
    middles = (members[:, None] ^ flips).ravel()
    owners = np.repeat(members, len(flips))
    order = np.argsort(middles, kind="stable")
    same = np.flatnonzero(middles[order][1:] == middles[order][:-1])
    pairs = np.stack([owners[order[same]], owners[order[same + 1]]], axis=1)
    return np.unique(pairs, axis=0)


def near_links(marks: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within two bits."""
    masks = []
    for places in combinations(range(PLACES), PLACES - MAX_BITS):
        mask = sum(0xFF << 8 * p for p in places)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    entries = marks.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("places", "bytes"))
    # A list holds at most 2^16 members: six of the eight bytes are the same in all.
    lists = entries.groupBy("places", "bytes").agg(F.collect_set("fingerprint").alias("members")).where(F.size("members") > 1)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_near(np.array(m.as_py(), dtype=np.int64).view(np.uint64)) for m in batch.column(0)]
            links = np.concatenate(found).view(np.int64) if found else np.empty((0, 2), dtype=np.int64)
            yield pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return lists.select("members").mapInArrow(verify, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id, fingerprint, component_id`` of every document.

    Documents are in one component when a chain of fingerprints at most two
    bits apart connects them; its id is the smallest document id in it.  Null
    and blank texts have the fingerprint zero and link like any other.  Null
    ids never name a component unless it has no other; repeated rows stay.
    """
    marks = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    firsts = stored(marks.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    roots = components(near_links(firsts))
    rooted = firsts.join(roots, firsts["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = rooted.join(named, "root").select(F.col("fingerprint").alias("_mark"), "component_id")
    return marks.join(classes, F.col("fingerprint") == F.col("_mark")).select(id_col, "fingerprint", "component_id")
