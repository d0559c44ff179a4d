"""Exact repeats across documents, found by sorting suffixes column by column.

A string of ``length`` bytes that occurs in two documents has the same anchor
in both: the k bytes of smallest hash in it.  Bytes around anchors that occur
in one document only are settled at once.  For the others, each anchor's
surroundings, as far as its strings reach, form a row, aligned at the anchor.

The rows of one part of the anchors are sorted as a multi-string suffix array
is built by insertion: each round puts one more symbol in front of every row's
suffix, sorts by that symbol while keeping the order reached before, and
updates the common prefixes of neighbours from the last round's.  Suffixes
whose common prefixes reach ``length`` are equal strings, and the smallest
document among them keeps its copy.

Where many documents share a passage, the anchors at its ends have as many
different surroundings as there are documents.  The strings of such crowded
anchors are compared one by one, spread by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.exchange import (
    cut_by_hash, grouped, joined_answers, packed, parts_for, ranges_for, relayed, texts_of, unpacked, with_answers)
from finmart.llm.tables import schema_with, stored
from finmart.llm.text import Block, block_of, mix64
from finmart.llm.winnowing import gram_hashes, window_minima

BLOCK = 2 << 20
ANCHOR = 26
#: An anchor with more different rows than this is crowded.
CROWDED = 1 << 16
#: Stands for a missing document id: such a document is after all others.
LAST = (1 << 63) - 1


def anchors_in(block: Block, length: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``position, hash, first, last`` of each anchor; its strings start from first to last."""
    _, data, starts, ends = block
    if len(data) < length:
        return (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))
    hashes = gram_hashes(data, k)
    best = window_minima(hashes, length - k + 1)
    end_of = np.repeat(np.concatenate([[0], ends]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    inside = np.flatnonzero(np.arange(length, length + len(best)) <= end_of[:len(best)])
    at = best[inside]
    new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(inside, prepend=-1) != 1))
    last = inside[np.append(new[1:], len(inside)) - 1] if len(new) else inside[:0]
    # Anchors have small hashes; mixed again, they spread evenly over the parts.
    return at[new], mix64(hashes[at[new]]), inside[new], last


def surroundings(block: Block, at: np.ndarray, first: np.ndarray, last: np.ndarray, length: int, k: int) -> np.ndarray:
    """A row of bytes around each anchor, as far as its strings reach, and 0 beyond."""
    places = (at - (length - k))[:, None] + np.arange(2 * length - k)
    inside = (places >= first[:, None]) & (places < last[:, None] + length)
    return np.where(inside, block.data[np.clip(places, 0, len(block.data) - 1)], 0).astype(np.uint8)


def distinct_rows(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place of each distinct pair of key and row, in order of the keys, and which of them each row is."""
    keyed = np.concatenate([keys.astype(">u8").view(np.uint8).reshape(-1, 8), rows], axis=1)
    _, one, same = np.unique(keyed.view(f"V{keyed.shape[1]}").ravel(), return_index=True, return_inverse=True)
    return one, same


def starts_also_in_smaller(rows: np.ndarray, ids: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """For each row, the columns (as bits) whose string of ``length`` also starts in a row of smaller id.

    Strings start in the columns ``first`` to ``last`` of a row.
    """
    columns = np.ascontiguousarray(rows.T)
    order, common = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int16)
    found = np.zeros(len(rows), dtype=np.uint64)
    for c in range(len(columns) - 1, -1, -1):
        symbols = columns[c][order]
        moved = np.argsort(symbols, kind="stable")
        updated = np.zeros_like(common)
        ends = np.cumsum(np.bincount(symbols, minlength=256))
        for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
            if b - a > 1:
                # Between two suffixes with the same new symbol, the least common prefix of all that stood between them counts.
                at = moved[a:b]
                updated[a + 1:b] = np.minimum.reduceat(common[:at[-1] + 1], at[:-1] + 1) + 1
        order, common = order[moved], updated
        if c <= len(columns) - length:
            valid = (first[order] <= c) & (c <= last[order])
            groups = np.flatnonzero(common < length)
            least = np.minimum.reduceat(np.where(valid, ids[order], LAST), groups)
            hit = valid & (np.repeat(least, np.diff(groups, append=len(order))) < ids[order])
            found[order[hit]] |= np.uint64(1) << np.uint64(c)
    return found


def _shared_anchors(blocked: DataFrame, parts: int, length: int, k: int) -> DataFrame:
    """``part, block, answer``: for every distinct anchor of a block, 1 if another block has it too, 2 if it is crowded as well."""
    crowded = CROWDED
    # Fewer rows than this in a block count as one.
    often = max(2, crowded >> 12)

    ranges = ranges_for(parts)
    # 32 bits tell the anchors of a part apart well enough to choose what is compared in full; relays need all to find the part.
    kind = "<u4" if ranges == parts else "<u8"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = block_of(texts_of(row["sizes"], row["text"]))
                at, found, first, last = anchors_in(block, length, k)
                hashes, which, n = np.unique(found, return_inverse=True, return_counts=True)
                different = np.ones(len(hashes), dtype=np.int64)
                many = np.flatnonzero((n >= often)[which])
                if len(many):
                    one, _ = distinct_rows(which[many], surroundings(block, at[many], first[many], last[many], length, k))
                    different = np.maximum(different, np.bincount(which[many][one], minlength=len(hashes)))
                spans = cut_by_hash(hashes, ranges)
                sent = hashes.astype(kind)
                yield pa.record_batch(
                    [pa.array([p for p, _, _ in spans], pa.int32()), pa.array([row["block"]] * len(spans), pa.int64()),
                     pa.array([sent[a:b].tobytes() for _, a, b in spans], pa.binary()),
                     pa.array([packed(different[a:b]) for _, a, b in spans], pa.binary())], names=["part", "block", "hashes", "different"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for batch in batches for r in batch.to_pylist()]
        if rows:
            hashes = [np.frombuffer(r["hashes"], dtype=kind) for r in rows]
            _, at, n = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
            total = np.bincount(at, unpacked([r["different"] for r in rows]))
            shared = np.where(n > 1, np.where(total > crowded, 2, 1), 0)[at].astype(np.uint8)
            answers = np.split(shared, np.cumsum([len(h) for h in hashes])[:-1])
            for row, bits in zip(rows, answers):
                yield pa.record_batch([pa.array([row["part"]], pa.int32()), pa.array([row["block"]]), pa.array([bits.tobytes()], pa.binary())],
                                      names=["part", "block", "answer"])

    asked = blocked.select("block", "sizes", "text").mapInArrow(ask, "part int, block bigint, hashes binary, different binary")
    return relayed(
        asked, parts, lambda sent: sent.repartitionById(parts, F.col("part")).mapInArrow(answer, "part int, block bigint, answer binary"),
        hashes="hashes", counts=("different",))


def _rows_to_compare(blocked: DataFrame, shared: DataFrame, parts: int, length: int, k: int) -> DataFrame:
    """Rows around shared anchors, and, as part -1, where in its block each one stands.

    Strings of crowded anchors follow in as many parts again, and their places
    as part -2.  Of equal rows or strings in a block only the one of smallest
    document is compared: it settles the others.
    """
    ranges = ranges_for(parts)

    def message(part: int, hashes: np.ndarray, *columns: np.ndarray) -> tuple:
        """Only relays need the hashes."""
        return part, *(c.tobytes() for c in columns), hashes.tobytes() if ranges < parts else b""

    def rows_of(block: Block, at: np.ndarray, hashes: np.ndarray, first: np.ndarray, last: np.ndarray, ids: np.ndarray) -> list[tuple]:
        order = np.lexsort((ids, hashes))
        at, hashes, first, last, ids = at[order], hashes[order], first[order], last[order], ids[order]
        left = at - (length - k)
        rows = surroundings(block, at, first, last, length, k)
        # Anchor hash first, so that each part's rows are together.
        one, same = distinct_rows(hashes, rows)
        later = ids > ids[one][same]
        spans = [(p, one[a:b]) for p, a, b in cut_by_hash(hashes[one], ranges)]
        reach = np.stack([first - left, last - left], axis=1).astype(np.uint8)
        return [(-1, np.stack([left, same, later, first - left, last - left]).astype("<i4").tobytes(), b"", b"", b"")] + [
            message(p, hashes[i], rows[i], ids[i], reach[i]) for p, i in spans]

    def strings_of(block: Block, first: np.ndarray, last: np.ndarray, ids: np.ndarray) -> list[tuple]:
        order = np.argsort(ids, kind="stable")
        first, n = first[order], (last - first + 1)[order]
        starts = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        ids = np.repeat(ids[order], n)
        hashes = gram_hashes(block.data, length)[starts]
        strings = np.lib.stride_tricks.sliding_window_view(block.data, length)[starts]
        one, same = distinct_rows(hashes, strings)
        later = ids > ids[one][same]
        spans = [(ranges + p, one[a:b]) for p, a, b in cut_by_hash(hashes[one], ranges)]
        return [(-2, np.stack([starts, same, later]).astype("<i4").tobytes(), b"", b"", b"")] + [
            message(p, hashes[i], strings[i], ids[i], ids[i][:0]) for p, i in spans]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = block_of(texts_of(row["sizes"], row["text"]))
                at, hashes, first, last = anchors_in(block, length, k)
                distinct, which = np.unique(hashes, return_inverse=True)
                known = np.frombuffer(joined_answers(row["answers"]), dtype=np.uint8)
                texts = np.searchsorted(block.starts, first, side="right") - 1
                ids = np.array([LAST if i is None else i for i in row["ids"]], dtype=np.int64)[texts]
                several = np.zeros(len(distinct), dtype=bool)
                low, high = np.full(len(distinct), len(block.starts)), np.full(len(distinct), -1)
                np.minimum.at(low, which, texts)
                np.maximum.at(high, which, texts)
                several = low < high
                crowded = (known > 1)[which]
                chosen = np.flatnonzero(((known > 0) | several)[which] & ~crowded)
                sent = rows_of(block, *(x[chosen] for x in (at, hashes, first, last, ids))) if len(chosen) else []
                if crowded.any():
                    sent += strings_of(block, *(x[crowded] for x in (first, last, ids)))
                if sent:
                    yield pa.record_batch(
                        [pa.array([s[0] for s in sent], pa.int32()), pa.array([row["block"]] * len(sent)),
                         *[pa.array([s[j] for s in sent], pa.binary()) for j in (1, 2, 3, 4)]], names=["part", "block", "rows", "ids", "reach", "hashes"])

    return with_answers(blocked.select("block", "ids", "sizes", "text"), shared).mapInArrow(
        cut, "part int, block bigint, rows binary, ids binary, reach binary, hashes binary")


def _compared(rows: DataFrame, parts: int, length: int, k: int) -> DataFrame:
    """``part, block, answer``: for each row sent, the starts (as bits) of strings to remove; for each string, whether to."""

    def of_rows(sent: list[dict], joined: np.ndarray, ids: np.ndarray) -> np.ndarray:
        reach = np.concatenate([np.frombuffer(r["reach"], dtype=np.uint8).reshape(-1, 2) for r in sent])
        return starts_also_in_smaller(joined.reshape(-1, 2 * length - k), ids, reach[:, 0], reach[:, 1], length)

    def of_strings(sent: list[dict], joined: np.ndarray, ids: np.ndarray) -> np.ndarray:
        _, same = np.unique(joined.view(f"V{length}"), return_inverse=True)
        least = np.full(len(ids), LAST)
        np.minimum.at(least, same, ids)
        return (least[same] < ids).astype(np.uint8)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = [r for batch in batches for r in batch.to_pylist()]
        for sent, judge in (([r for r in given if r["part"] < parts], of_rows), ([r for r in given if r["part"] >= parts], of_strings)):
            if sent:
                ids = [np.frombuffer(r["ids"], dtype=np.int64) for r in sent]
                found = judge(sent, np.frombuffer(b"".join(r["rows"] for r in sent), dtype=np.uint8), np.concatenate(ids))
                for r, bits in zip(sent, np.split(found, np.cumsum([len(i) for i in ids])[:-1])):
                    yield pa.record_batch([pa.array([r["part"]], pa.int32()), pa.array([r["block"]]), pa.array([bits.tobytes()], pa.binary())],
                                          names=["part", "block", "answer"])

    return relayed(
        rows.where("part >= 0"), parts,
        lambda sent: sent.repartitionById(parts, F.col("part") % parts).mapInArrow(compare, "part int, block bigint, answer binary"), hashes="hashes")


def without_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50, keep: tuple[str, ...] = (), whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte of a string of ``length`` bytes that also starts in a document of smaller id.

    Returns ``id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes) and
    the columns in ``keep``.  With ``whole_characters``, characters that lose
    only some of their bytes stay.  Strings never span documents and are judged
    on the input.  Null texts are empty; rows with equal ids do not remove from
    each other; rows without id come after all others.  A string may be
    ``ANCHOR + 63`` bytes long at most.
    """
    k = min(ANCHOR, length)
    if length - k > 63:
        raise ValueError(f"length must be at most {ANCHOR + 63}")
    carried = F.struct(F.lit(0).alias("_"), *[F.col(c) for c in keep])
    blocked = grouped(docs, id_col, text_col, carried, BLOCK)
    parts = parts_for(blocked)
    ranges = ranges_for(parts)
    shared = stored(_shared_anchors(blocked, parts, length, k), "anchors")
    rows = stored(_rows_to_compare(blocked, shared, parts, length, k), "anchor-rows")
    answers = stored(_compared(rows, parts, length, k), "repeats").unionByName(rows.where("part < 0").select("part", "block", F.col("rows").alias("answer")))
    kind = blocked.schema["carried"].dataType.elementType

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                sizes, text, given = (batch.column(j)[i].as_py() for j in (2, 3, 4))
                block = block_of(texts_of(sizes, text))
                places = {a["part"]: a["answer"] for a in given or [] if a["part"] < 0}
                starts = np.zeros(len(block.data) + 1, dtype=np.int64)
                if -1 in places:
                    left, same, later, first, last = np.frombuffer(places[-1], dtype="<i4").reshape(5, -1).astype(np.int64)
                    found = np.frombuffer(joined_answers([a for a in given if 0 <= a["part"] < ranges]), dtype=np.uint64)[same]
                    for c in range(length - k + 1):
                        hit = np.where(later > 0, (first <= c) & (c <= last), (found >> np.uint64(c) & np.uint64(1)) > 0)
                        starts[left[hit] + c + 1] = 1
                if -2 in places:
                    at, same, later = np.frombuffer(places[-2], dtype="<i4").reshape(3, -1)
                    found = np.frombuffer(joined_answers([a for a in given if a["part"] >= ranges]), dtype=np.uint8)[same]
                    starts[at[(later > 0) | (found > 0)] + 1] = 1
                covering = np.cumsum(starts)
                gone = covering[1:] > np.concatenate([np.zeros(min(length, len(block.data)), dtype=np.int64), covering[1:-length]])
                if whole_characters:
                    lead = np.flatnonzero(block.data & 0xC0 != 0x80)
                    gone = np.repeat(np.logical_and.reduceat(gone, lead), np.diff(lead, append=len(gone)))
                total = np.concatenate([[0], np.cumsum(gone)])
                runs = np.concatenate([[0], np.cumsum(np.diff(gone.astype(np.int8), prepend=0) > 0)])
                remaining = block.data[~gone].tobytes()
                a, b = block.starts, block.ends
                kept = [remaining[x:y] for x, y in zip((a - total[a]).tolist(), (b - total[b]).tolist())]
                yield pa.record_batch(
                    [batch.column(0)[i].values, batch.column(1)[i].values, pa.array(b - a), pa.array(total[b] - total[a]),
                     pa.array(runs[b] - runs[a]), pa.array(kept, pa.binary())],
                    names=["_id", "_carried", "n_bytes", "n_removed", "n_spans", "kept"])

    cleaned = with_answers(blocked, answers).select("ids", "carried", "sizes", "text", "answers").mapInArrow(
        remove, schema_with("_id bigint, _carried int, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary", _carried=kind))
    return cleaned.select(F.col("_id").alias(id_col), "n_bytes", "n_removed", "n_spans", "kept", *[F.col("_carried")[c].alias(c) for c in keep])
