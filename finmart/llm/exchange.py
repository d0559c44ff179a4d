"""Blocks of documents that ask the corpus questions and get answers.

Documents are packed into blocks of a few megabytes, one row each, and stored.
A block lists the distinct hashes it wants to know about, cut into parts by
range of hash; all questions of a part meet in one task, which answers each
block in the order of its question.  So a hash costs one entry per block, no
matter how many documents share it, and no table of all hashes is ever needed
in one place.

A block sends ``FAN`` messages at most, one per range of hashes.  Where the
corpus needs more parts than that, relays stand in between: each takes one
range from many blocks, sends its questions on to the parts in that range
together, and hands the answers back.  So twice the text sends twice the
messages, and none shrinks to a few hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart.llm.tables import LARGE_ROWS, schema_with, stored
from finmart.llm.text import as_bytes, blocks

PART_BYTES = 16 << 20
#: Ranges of hashes that a block tells apart, and relays for each of them.
FAN = 4096


def grouped(docs: DataFrame, id_col: str, text_col: str, carried: Column, block_bytes: int) -> DataFrame:
    """``block, ids, carried, sizes, text``: documents in stored blocks of whole texts."""
    chosen = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"), carried.alias("_carried"))
    kind = T.ArrayType(chosen.schema["_carried"].dataType)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = as_bytes(batch.column(1))
            for block in blocks(texts, block_bytes):
                n = len(block.starts)
                listed = lambda x: pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.concat_arrays([x.slice(block.first, n)]))
                own = texts[block.first:block.first + n]
                yield pa.record_batch(
                    [pa.array([number]), listed(batch.column(0)), listed(batch.column(2)),
                     pa.array([[len(t) for t in own]], pa.list_(pa.int64())), pa.array([b"".join(own)], pa.binary())],
                    names=["block", "ids", "carried", "sizes", "text"])
                number += 1

    return stored(chosen.mapInArrow(
        group, schema_with("block bigint, ids array<bigint>, carried int, sizes array<bigint>, text binary", carried=kind)), "text-blocks", LARGE_ROWS)


def texts_of(sizes: list[int], text: bytes) -> list[bytes]:
    ends = np.cumsum(sizes).tolist()
    return [text[b - n:b] for b, n in zip(ends, sizes)]


def parts_for(blocked: DataFrame) -> int:
    """Number of parts that keeps each one's questions to a few megabytes."""
    return max(1, (blocked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES)


def ranges_for(parts: int) -> int:
    """Number of ranges that blocks cut their hashes into: the parts themselves, if there are few."""
    return min(parts, FAN)


def cut_by_hash(hashes: np.ndarray, parts: int) -> list[tuple[int, int, int]]:
    """``part, start, end`` of each part that sorted ``hashes`` have entries in."""
    part = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
    return list(zip(part[starts].tolist(), starts.tolist(), np.append(starts[1:], len(hashes)).tolist()))


def packed(counts: np.ndarray) -> bytes:
    """Counts in a byte each, followed by those that need more."""
    large = counts >= 255
    return len(counts).to_bytes(4, "little") + np.where(large, 255, counts).astype(np.uint8).tobytes() + counts[large].astype("<u8").tobytes()


def unpacked(messages: Iterable[bytes]) -> np.ndarray:
    """The counts in several :func:`packed` messages, one after the other."""
    found = [np.empty(0, dtype=np.int64)]
    for message in messages:
        n = int.from_bytes(message[:4], "little")
        counts = np.frombuffer(message, dtype=np.uint8, count=n, offset=4).astype(np.int64)
        counts[counts == 255] = np.frombuffer(message, dtype="<u8", offset=4 + n)
        found.append(counts)
    return np.concatenate(found)


def relayed(
    messages: DataFrame, parts: int, judge: Callable[[DataFrame], DataFrame], hashes: str, counts: Sequence[str] = (),
) -> DataFrame:
    """``part, block, answer`` of ``judge`` to messages ``part, block, ...`` that blocks cut into ranges.

    The column ``hashes`` has the sorted hashes of a message's entries.  Those in ``counts``,
    which may include the answer, are :func:`packed`; all others have a fixed number of
    bytes for each entry.  Ranges from :func:`ranges_for` on are a second kind of message,
    for as many parts again.  Answers to no block in particular, of block -1, are passed on.
    """
    ranges = ranges_for(parts)
    if ranges == parts:
        return judge(messages)
    columns = [c for c in messages.columns if c not in ("part", "block")]
    relay = F.col("part").cast("long") * FAN + F.pmod(F.xxhash64("block"), F.lit(FAN))
    held = stored(messages.withColumn("relay", relay), "relayed")

    def entries(table: pa.Table, column: str, n: int) -> np.ndarray:
        found = table[column].to_pylist()
        return unpacked(found) if column in counts else np.frombuffer(b"".join(found), dtype=np.uint8).reshape(n, -1)

    def message(column: str, values: np.ndarray) -> bytes:
        return packed(values) if column in counts else values.tobytes()

    def sorted_hashes(sent: pa.Table) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Entries in each message, their order by hash, and the hashes in that order."""
        lists = sent[hashes].to_pylist()
        values = np.frombuffer(b"".join(lists), dtype="<u8")
        order = np.argsort(values, kind="stable")
        return [len(x) // 8 for x in lists], order, values[order]

    def forward(sent: pa.Table) -> pa.Table:
        sent = sent.sort_by("block")
        _, order, ranked = sorted_hashes(sent)
        spans = cut_by_hash(ranked, parts)
        kind = parts if sent["part"][0].as_py() >= ranges else 0
        values = {c: entries(sent, c, len(order))[order] for c in columns}
        return pa.table(
            {"part": pa.array([kind + p for p, _, _ in spans], pa.int32()), "block": pa.array([sent["relay"][0].as_py()] * len(spans), pa.int64())}
            | {c: pa.array([message(c, values[c][a:b]) for _, a, b in spans], pa.binary()) for c in columns})

    def hand_back(sent: pa.Table, answers: pa.Table) -> pa.Table:
        sent = sent.sort_by("block")
        sizes, order, _ = sorted_hashes(sent)
        found = entries(answers.sort_by("part"), "answer", len(order))
        given = np.empty_like(found)
        given[order] = found
        own = [message("answer", x) for x in np.split(given, np.cumsum(sizes)[:-1])]
        return pa.table({"part": sent["part"], "block": sent["block"], "answer": pa.array(own, pa.binary())})

    schema = "part int, block bigint, answer binary"
    asked = held.groupBy("relay").applyInArrow(forward, "part int, block bigint, " + ", ".join(f"{c} binary" for c in columns))
    answers = stored(judge(asked), "relayed-answers")
    to_blocks = held.select("relay", "part", "block", hashes).groupBy("relay").cogroup(answers.where("block >= 0").groupBy("block"))
    return to_blocks.applyInArrow(hand_back, schema).unionByName(answers.where("block < 0"))


def with_answers(blocked: DataFrame, answers: DataFrame) -> DataFrame:
    """Blocks with ``answers``: theirs of all parts, as a list of ``part, answer``."""
    listed = answers.groupBy(F.col("block").alias("_block")).agg(F.collect_list(F.struct("part", "answer")).alias("answers"))
    return blocked.join(listed, F.col("block") == F.col("_block"), "left").drop("_block")


def in_order(answers: list[dict] | None) -> list[bytes]:
    return [a["answer"] for a in sorted(answers or [], key=lambda a: a["part"])]


def joined_answers(answers: list[dict] | None) -> bytes:
    return b"".join(in_order(answers))
