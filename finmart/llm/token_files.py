"""Token ids of a corpus in compact binary files.

A file starts with the lengths of a canonical Huffman code over all token ids;
the codes themselves follow from the lengths.  Then come blocks that can be
decoded alone: document ids, token counts, the bit offset of every
``STRIDE``-th token, and the coded tokens.  Decoding starts at all offsets at
once and reads one token of each by a table of the next ``MAX_BITS`` bits.

Records are framed by a line feed, because Spark's text writer puts one after
each row; it also commits the files, on any file system that Spark writes to.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart.llm.bpe import tokens_of
from finmart.llm.tables import brief_shuffles, stored
from finmart.llm.text import as_bytes
from finmart.sources.storage import scratch_dir

MAX_BITS = 20
STRIDE = 512
BLOCK_TOKENS = 1 << 20
FILE_HEAD = "<4sqI"  # magic, number of the file in order, size of the vocabulary
BLOCK_HEAD = "<4sIII"  # magic, documents, tokens, bytes of coded tokens
NO_ID = -(1 << 63)


def id_kind(vocabulary: int) -> np.dtype:
    """Little-endian type that holds all ids between tokenizing and coding."""
    return np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Lengths of the best prefix code of at most ``limit`` bits; 0 for ids that never occur."""
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    used = used[np.argsort(counts[used], kind="stable")]
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    leaves = counts[used].astype(np.float64)
    # Each round pairs up the cheapest of leaves and earlier pairs; a leaf's length is
    # the number of rounds in which it is among those that the next round takes.
    rounds, items = [], leaves
    for _ in range(limit):
        from_leaf = np.ones(len(leaves), dtype=bool)
        if rounds:
            pairs = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
            items = np.concatenate([leaves, pairs])
            from_leaf = np.concatenate([from_leaf, np.zeros(len(pairs), dtype=bool)])
            order = np.argsort(items, kind="stable")
            items, from_leaf = items[order], from_leaf[order]
        rounds.append(from_leaf)
    taken = 2 * len(used) - 2
    for from_leaf in reversed(rounds):
        n = int(from_leaf[:taken].sum())
        lengths[used[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``order`` of the used ids by length and id, and each one's code, left-aligned to ``MAX_BITS``."""
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    widths = np.int64(1) << (MAX_BITS - lengths[order].astype(np.int64))
    return order, np.cumsum(widths) - widths


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Coded ``ids`` and the bit offset of every ``STRIDE``-th; ``codes`` by id, left-aligned."""
    n = lengths[ids].astype(np.int64)
    at = np.cumsum(n) - n
    size = (int(n.sum()) + 31) // 32 + 2
    words = np.zeros(size, dtype=np.uint64)
    if len(ids):
        word = at >> 5
        bits = codes[ids].astype(np.uint64) << (64 - MAX_BITS - (at & 31)).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        sums = np.add.reduceat(bits, first)
        words[word[first]] += sums >> np.uint64(32)
        words[word[first] + 1] += sums & np.uint64(0xFFFFFFFF)
    return words.astype(">u4").tobytes(), at[::STRIDE].astype("<u4")


class Decoder:
    """Decodes blocks by a table of all ``MAX_BITS``-bit beginnings."""

    def __init__(self, lengths: np.ndarray):
        order, starts = canonical_codes(lengths)
        widths = np.diff(starts, append=1 << MAX_BITS)
        self.ids = np.repeat(order, widths).astype(np.uint32)
        self.lengths = lengths[self.ids].astype(np.int64)

    def unpack(self, coded: bytes, offsets: np.ndarray, n: int) -> np.ndarray:
        raw = np.frombuffer(coded, dtype=np.uint8).astype(np.uint32)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at, last = offsets.astype(np.int64), 8 * len(window) - 1
        out = np.empty((min(STRIDE, n), len(at)), dtype=np.uint32)
        for i in range(len(out)):
            key = window[at >> 3] >> (32 - MAX_BITS - (at & 7)).astype(np.uint32) & ((1 << MAX_BITS) - 1)
            out[i] = self.ids[key]
            at = np.minimum(at + self.lengths[key], last)
        return out.T.ravel()[:n]


def write(encoded: DataFrame, path: str, vocabulary: int, file_tokens: int = 1 << 24) -> None:
    """Write ``id, ids`` (as :func:`tokenize` gives them) as token files in order of id.

    Null ids come first and equal ids in order of a hash of their tokens.  Code lengths
    come from the counts over all documents: one number for each token id.
    """
    id_col, kind = encoded.columns[0], id_kind(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            for ids in as_bytes(batch.column(0)):
                total += np.bincount(np.frombuffer(ids, dtype=kind), minlength=vocabulary)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counts = np.zeros(vocabulary, dtype=np.int64)
    for row in encoded.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    lengths = code_lengths(counts)
    order, starts = canonical_codes(lengths)
    codes = np.zeros(vocabulary, dtype=np.int64)
    codes[order] = starts

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record = lambda x: pa.record_batch([pa.array([x], pa.binary())], names=["value"])
        begun = False
        for batch in batches:
            texts = as_bytes(batch.column(1))
            sizes = np.fromiter((len(t) // kind.itemsize for t in texts), dtype=np.int64, count=len(texts))
            keys = np.array([NO_ID if i is None else i for i in batch.column(0).to_pylist()], dtype="<i8")
            part = np.cumsum(sizes) // BLOCK_TOKENS
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
                if not len(rows):
                    continue
                if not begun:
                    begun = True
                    yield record(struct.pack(FILE_HEAD, b"TOKF", TaskContext.get().partitionId(), vocabulary) + lengths.tobytes())
                ids = np.frombuffer(b"".join(texts[rows[0]:rows[-1] + 1]), dtype=kind)
                coded, offsets = pack(ids, lengths, codes)
                yield record(struct.pack(BLOCK_HEAD, b"TOKB", len(rows), len(ids), len(coded)) + keys[rows].tobytes()
                             + sizes[rows].astype("<u4").tobytes() + offsets.tobytes() + coded)

    files = max(1, int(counts.sum()) // file_tokens)
    # Range limits are sampled on the driver, so the order must not need whole documents.
    order = [F.asc_nulls_first(id_col), F.xxhash64("ids")]
    ordered = encoded.repartitionByRange(files, *order).sortWithinPartitions(*order)
    with brief_shuffles(encoded.sparkSession):
        ordered.mapInArrow(encode, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\n").text(path)


def documents_in(content: bytes) -> Iterator[tuple[int, list, np.ndarray, np.ndarray]]:
    """``file number, document ids, token counts, tokens`` of each block of a file."""
    _, number, vocabulary = struct.unpack_from(FILE_HEAD, content)
    at = struct.calcsize(FILE_HEAD)
    decoder = Decoder(np.frombuffer(content, dtype=np.uint8, count=vocabulary, offset=at))
    at += vocabulary + 1
    while at < len(content):
        _, n_docs, n_tokens, n_bytes = struct.unpack_from(BLOCK_HEAD, content, at)
        at += struct.calcsize(BLOCK_HEAD)
        arrays = []
        for kind, n in (("<i8", n_docs), ("<u4", n_docs), ("<u4", -(-n_tokens // STRIDE))):
            arrays.append(np.frombuffer(content, dtype=kind, count=n, offset=at))
            at += arrays[-1].nbytes
        keys = [None if k == NO_ID else k for k in arrays[0].tolist()]
        yield number, keys, arrays[1], decoder.unpack(content[at:at + n_bytes], arrays[2], n_tokens)
        at += n_bytes + 1


def read(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """``id, start, n_tokens, ids_crc32`` of every document in the files at ``path``.

    ``start`` is the number of tokens in all documents before it; the checksum
    covers its ids as little-endian 32-bit numbers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                start = 0
                for number, keys, sizes, ids in documents_in(content.as_py()):
                    ends = np.cumsum(sizes, dtype=np.int64)
                    raw = memoryview(ids.astype("<u4").tobytes())
                    sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                    yield pa.record_batch(
                        [pa.array(np.full(len(keys), number)), pa.array(keys, pa.int64()), pa.array(start + ends - sizes),
                         pa.array(sizes.astype(np.int64)), pa.array(sums, pa.int64())],
                        names=["file", id_col, "start", "n_tokens", "ids_crc32"])
                    start += int(ends[-1])

    files = spark.read.format("binaryFile").load(path).where("length > 1").select("content")
    found = stored(files.mapInArrow(decode, f"file bigint, `{id_col}` bigint, start bigint, n_tokens bigint, ids_crc32 bigint"), "decoded")
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    totals = found.groupBy(F.col("file").alias("_file")).agg(F.sum("n_tokens").alias("n")).select(
        "_file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    return found.join(totals, F.col("file") == F.col("_file")).select(
        id_col, (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32")


def tokenize(docs: DataFrame, tokenizer_path: str, vocabulary: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids`` of every document: its tokens and ``end_id``, as bytes of the type for the vocabulary."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = id_kind(vocabulary)
        end = np.array([end_id], dtype=kind).tobytes()
        for batch in batches:
            ids = [i.astype(kind).tobytes() + end for i in tokens_of(as_bytes(batch.column(1)), tokenizer_path)]
            yield pa.record_batch([batch.column(0), pa.array(ids, pa.binary())], names=[id_col, "ids"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), text_col).mapInArrow(encode, f"`{id_col}` bigint, ids binary")


def write_and_read(docs: DataFrame, tokenizer_path: str, vocabulary: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize ``docs`` into files in the shared folder, then list what the files hold.

    Null texts count as empty and hold the end id alone; every row is kept,
    also repeated ones.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    path = scratch_dir(spark, "token-files")
    write(stored(tokenize(docs, tokenizer_path, vocabulary, end_id, id_col, text_col), "tokens"), path, vocabulary)
    return read(spark, path, id_col)
