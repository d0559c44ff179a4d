"""Byte-pair encoding of whole texts with a public tokenizer.

A text is cut before white space that follows a visible character: no token
and no rule of the tokenizers reaches across such a cut, so every stretch
between two cuts can be encoded once and looked up from then on.

Stretches that offer no cut for long (encoded data, text without spaces) are
encoded as a tree: pieces are encoded side by side, then joined in pairs.
Around each join a window of text is encoded again, and grown until it agrees
with the left piece on its left and with the right piece on its right.  Byte
pairs only depend on neighbouring tokens, so agreement on both sides makes the
joined sequence the encoding of the joined text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from finmart.llm.text import IS_SPACE, as_bytes, block_of, blocks, segment_hashes

Token = tuple[int, int, int]

#: A line feed, a space, a word and marks: each is a stretch of its own to both byte-level kinds of tokenizer.
PLAIN = re.compile(r"(\n?)( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: Byte-level vocabularies write visible bytes as themselves and the others as characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
SPACE = chr(BYTE_CHARACTERS[32])


class TreeEncoder:
    """Encodes text without cuts, in ``leaf`` characters at a time."""

    def __init__(self, tokenizer, leaf: int = 2048, window: int = 32, agreeing: int = 3):
        self.tokenizer, self.leaf, self.window, self.agreeing = tokenizer, leaf, window, agreeing

    def _tokens(self, texts: list[str], at: list[int]) -> list[list[Token]]:
        encoded = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [[(i, a + start, b + start) for i, (a, b) in zip(e.ids, e.offsets)] for e, start in zip(encoded, at)]

    def encode(self, text: str) -> list[int]:
        limits = [*range(0, len(text), self.leaf), len(text)]
        parts = self._tokens([text[a:b] for a, b in zip(limits, limits[1:])], limits[:-1])
        while len(parts) > 1:
            joined = [self._join(text, parts[i], parts[i + 1], *limits[i:i + 3]) for i in range(0, len(parts) - 1, 2)]
            parts = joined + parts[2 * len(joined):]
            limits = [*limits[:-1:2], limits[-1]]
        return [t[0] for t in parts[0]] if parts else []

    def _runs(self, tokens: list[Token]) -> list[tuple[Token, ...]]:
        return list(zip(*(tokens[i:] for i in range(self.agreeing))))

    def _join(self, text: str, left: list[Token], right: list[Token], start: int, cut: int, end: int) -> list[Token]:
        reach = self.window
        while True:
            a, b = max(start, cut - reach), min(end, cut + reach)
            middle = self._tokens([text[a:b]], [a])[0]
            runs = self._runs(middle)
            from_left = from_right = None
            if a == start:
                from_left = 0, 0
            else:
                low = next((i for i in range(len(left), 0, -1) if left[i - 1][1] < a), 0)
                known = {r: low + i for i, r in enumerate(self._runs(left[low:]))}
                from_left = next(((known[r], i) for i, r in enumerate(runs) if r in known and r[-1][2] <= cut), None)
            if b == end:
                from_right = len(right), len(middle)
            else:
                high = next((i for i, t in enumerate(right) if t[1] >= b), len(right))
                known = {r: i for i, r in enumerate(self._runs(right[:high]))}
                from_right = next(((known[r], i) for i, r in reversed(list(enumerate(runs))) if r in known and r[0][1] >= cut), None)
            if from_left and from_right:
                return left[:from_left[0]] + middle[from_left[1]:from_right[1]] + right[from_right[0]:]
            reach *= 2


class TextEncoder:
    """Encodes blocks of texts; stretches met before are looked up."""

    #: Ids remembered; beyond it, new stretches are encoded each time, as are those of more bytes than ``BRIEF``.
    REMEMBERED = 4_000_000
    BRIEF = 64
    LONG = 4096

    def __init__(self, path: str):
        os.environ.setdefault("RAYON_NUM_THREADS", os.environ.get("OMP_NUM_THREADS", "1"))
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tree = TreeEncoder(self.tokenizer)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.model, self.marks = self.tokenizer.model, {"": []}
        self.spaced, self.cased = (self._whole(a) != self._whole(b) for a, b in ((" a", "a"), ("A", "a")))
        # Words go straight to the model if that gives what the whole tokenizer gives.
        tried = ["\nHarbour", " été,", "Straße%%%", " Ñandú.", "a"]
        self.direct = all(self._plain(PLAIN.fullmatch(t), {}) == self._whole(t) for t in tried)
        self.keys = np.empty(0, dtype=np.uint64)
        self.starts = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=self.dtype)
        self.lengths = np.empty(0, dtype=np.int32)

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _mark(self, text: str) -> list[int]:
        if text not in self.marks:
            if len(self.marks) > 10_000:
                return self._whole(text)
            self.marks[text] = self._whole(text)
        return self.marks[text]

    def _plain(self, found: re.Match, words: dict[str, list[int]]) -> list[int]:
        line, space, word, marks = found.groups()
        word = (space if self.spaced else "") + (word if self.cased else word.lower())
        if word not in words:
            characters = word.replace(" ", SPACE) if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            words[word] = [t.id for t in self.model.tokenize(characters)]
        return self._mark(line) + words[word] + self._mark(marks)

    def _encode_new(self, texts: list[str]) -> list[list[int]]:
        words: dict[str, list[int]] = {}
        found = [PLAIN.fullmatch(t) if self.direct and len(t) <= self.LONG else None for t in texts]
        others = [t for t, m in zip(texts, found) if m is None]
        short = self.tokenizer.encode_batch([t if len(t) <= self.LONG else "" for t in others], add_special_tokens=False)
        rest = iter([e.ids if len(t) <= self.LONG else self.tree.encode(t) for t, e in zip(others, short)])
        return [next(rest) if m is None else self._plain(m, words) for m in found]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of each UTF-8 text."""
        _, data, starts, ends = block_of(texts)
        space = IS_SPACE[data]
        before, further = data[1:-1], data[:-2]
        # A visible ASCII character, or a two-byte one that can't be a space; others don't allow a cut.
        visible = np.where(before < 0x80, before > 0x20, (further >= 0xC3) & (further <= 0xDF))
        cut = np.zeros(len(data), dtype=bool)
        cut[2:] = space[2:] & visible
        cut[ends] = False
        cut[starts] = True
        units = np.flatnonzero(cut)
        keys, first, inverse = np.unique(segment_hashes(data, units), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        stops = np.append(units[1:], len(data))
        stops = np.where(space[stops - 1] & np.isin(stops - 1, ends), stops - 1, stops)
        new = np.flatnonzero(~known)
        long = (stops - units)[first[new]] > self.BRIEF
        new, brief = np.concatenate([new[~long], new[long]]), new[~long]
        raw = data.tobytes()
        found = self._encode_new([raw[a:b].decode() for a, b in zip(units[first[new]].tolist(), stops[first[new]].tolist())])
        lengths, offsets = np.empty(len(keys), dtype=np.int32), np.empty(len(keys), dtype=np.int64)
        lengths[known], offsets[known] = self.lengths[at[known]], self.starts[at[known]]
        lengths[new] = np.fromiter(map(len, found), dtype=np.int32, count=len(found))
        offsets[new] = len(self.ids) + np.cumsum(lengths[new]) - lengths[new]
        store = np.concatenate([self.ids, np.fromiter((i for f in found for i in f), dtype=self.dtype)])
        if len(self.ids) < self.REMEMBERED and len(brief):
            self.ids = store[:len(self.ids) + lengths[brief].sum()].copy()
            self.keys = np.insert(self.keys, at[brief], keys[brief])
            self.starts = np.insert(self.starts, at[brief], offsets[brief])
            self.lengths = np.insert(self.lengths, at[brief], lengths[brief])
        n = lengths[inverse].astype(np.int64)
        total = np.cumsum(n)
        ids = store[np.repeat(offsets[inverse] - total + n, n) + np.arange(total[-1] if len(total) else 0)]
        last = np.searchsorted(units, starts[1:]) - 1
        return np.split(ids, total[last])


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def tokens_of(texts: list[bytes], path: str) -> Iterator[np.ndarray]:
    """Token ids of every text, encoded block by block."""
    for block in blocks(texts):
        yield from encoder(path).encode(texts[block.first:block.first + len(block.starts)])


def encode_and_decode(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids, decoded`` of every document: its token ids and the text that they decode to.

    Null texts count as empty: no ids, decoded to the empty text.  The
    tokenizer's file must be at ``tokenizer_path`` on every machine.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(tokenizer_path).tokenizer.decode
        for batch in batches:
            texts = as_bytes(batch.column(1))
            for block in blocks(texts):
                n = len(block.starts)
                ids = encoder(tokenizer_path).encode(texts[block.first:block.first + n])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
                decoded = [decode(i.tolist(), skip_special_tokens=False) for i in ids]
                yield pa.record_batch([batch.column(0).slice(block.first, n), lists, pa.array(decoded, pa.string())], names=[id_col, "ids", "decoded"])

    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {id_type}, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens`` and SHA-256 digests of the ids, as decimal text, and of the decoded text."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decode = encoder(tokenizer_path).tokenizer.decode
            rows = []
            for ids in tokens_of(as_bytes(batch.column(1)), tokenizer_path):
                ids = ids.tolist()
                rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(decode(ids, skip_special_tokens=False).encode()).hexdigest()))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.record_batch([batch.column(0), pa.array(columns[0], pa.int64()), *[pa.array(c, pa.string()) for c in columns[1:]]],
                                  names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(id_col, text_col).mapInArrow(
        digest, f"`{id_col}` {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
