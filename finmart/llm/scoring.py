"""Language-model scores of documents by a weighted backoff automaton.

The automaton has a state for every pair of words seen twice or more in training,
one for every word, and a root.  A state's arcs are the words seen after it, with smoothed
weights; its failure arc leads to the state of its last word alone, and from
there to the root, which has an arc for every known word and one for all unknown
ones.  A text is read once from left to right: each token follows its arc, or
failure arcs to a state that has one, and the log-probabilities add up.

The whole automaton never meets in one place.  Documents are grouped into
blocks; each block asks for the counts of the words and pairs it contains, the
counts are summed over the corpus in parts by hash, and every block gets the
part of the automaton that its own texts can reach.  Runs of three words, the
arcs of the pairs' states, are asked for in a second round, and only where both
pairs in them were seen ``OFTEN``: others could say little and are most of all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.llm.exchange import cut_by_hash, grouped, in_order, packed, parts_for, ranges_for, relayed, texts_of, unpacked, with_answers
from finmart.llm.tables import stored
from finmart.llm.text import BYTE_VALUES, IS_SPACE, LOWER, block_of, mix64, segment_hashes, word_spans

WORD_VALUES = np.where(IS_SPACE, np.uint64(0), BYTE_VALUES[LOWER])
#: The token that ends every text; as a context it also stands for a text's start.
END = 0x5851F42D4C957F2C
BLOCK = 4 << 20
#: How often a pair must be seen to have a state, or to end an arc of one.
OFTEN = 2
KEY_TYPE, COUNT_TYPE = "<u8", "<u8"


class Tokens(NamedTuple):
    """Sorted distinct ``keys`` of a block's words (even) and pairs (odd), and where each token's are."""

    keys: np.ndarray
    words: np.ndarray
    pairs: np.ndarray
    contexts: np.ndarray
    first: np.ndarray  # each text's first token


def tokens_in(texts: list[bytes]) -> Tokens:
    _, data, _, ends = block_of(texts)
    starts, _ = word_spans(data)
    before = np.searchsorted(starts, ends)
    last = before + np.arange(len(texts))
    words = np.full(len(starts) + len(texts), END, dtype=np.uint64)
    inside = np.ones(len(words), dtype=bool)
    inside[last] = False
    words[inside] = segment_hashes(data, starts, WORD_VALUES) & ~np.uint64(1)
    contexts = np.concatenate([[np.uint64(END)], words[:-1]])
    pairs = mix64(contexts * np.uint64(0x9E3779B97F4A7C15) + words) | np.uint64(1)
    keys, at = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    words, pairs = at[:len(words)], at[len(words):]
    end = words[last[0]]
    return Tokens(keys, words, pairs, np.concatenate([[end], words[:-1]]), np.concatenate([[0], last[:-1] + 1]))


class Triples(NamedTuple):
    """Sorted distinct ``keys`` of runs of three words, the tokens that end them, and where each one's key is."""

    keys: np.ndarray
    ends: np.ndarray
    at: np.ndarray


def triples_in(tokens: Tokens, counts: np.ndarray) -> Triples:
    """Runs of three that can be arcs, by the ``counts`` of words and pairs."""
    inner = np.ones(len(tokens.words), dtype=bool)
    inner[tokens.first] = False
    ends = np.flatnonzero(inner)
    ends = ends[np.minimum(counts[tokens.pairs[ends - 1]], counts[tokens.pairs[ends]]) >= OFTEN]
    hashes = mix64(tokens.keys[tokens.pairs[ends - 1]] * np.uint64(0xBF58476D1CE4E5B9) + tokens.keys[tokens.words[ends]]) | np.uint64(1)
    keys, at = np.unique(hashes, return_inverse=True)
    return Triples(keys, ends, at)


def trained_tokens(row: dict, tokens: Tokens) -> np.ndarray:
    """1 for every token of a text that is in training, 0 for the others."""
    return np.repeat(~np.array(row["carried"]), np.diff(tokens.first, append=len(tokens.words))).astype(np.int64)


def words_and_pairs(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a block's words and pairs, and how often each occurs in its training texts."""
    tokens = tokens_in(texts_of(row["sizes"], row["text"]))
    trained = trained_tokens(row, tokens)
    return tokens.keys, np.bincount(tokens.words, trained, len(tokens.keys)) + np.bincount(tokens.pairs, trained, len(tokens.keys))


def frequent_triples(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The same for runs of three, given the counts of words and pairs."""
    tokens = tokens_in(texts_of(row["sizes"], row["text"]))
    triples = triples_in(tokens, unpacked(in_order(row["answers"])))
    return triples.keys, np.bincount(triples.at, trained_tokens(row, tokens)[triples.ends], len(triples.keys))


def corpus_counts(blocked: DataFrame, parts: int, wanted: Callable[[dict], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``part, block, answer``: training counts over all blocks of the keys of each one, in key order.

    ``wanted`` gives a block's sorted keys and their counts in it.  The row of block
    -1 has a part's totals instead: tokens, distinct words, and words that occur
    once and twice.
    """
    ranges = ranges_for(parts)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, counts = wanted(row)
                spans = cut_by_hash(keys, ranges)
                counts = counts.astype(np.int64)
                yield pa.record_batch(
                    [pa.array([p for p, _, _ in spans], pa.int32()), pa.array([row["block"]] * len(spans), pa.int64()),
                     pa.array([keys[a:b].tobytes() for _, a, b in spans], pa.binary()),
                     pa.array([packed(counts[a:b]) for _, a, b in spans], pa.binary())], names=["part", "block", "keys", "counts"])

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, asked, keys, counts = 0, [], [], []
        for batch in batches:
            part = batch.column(0)[0].as_py()
            asked += batch.column(1).to_pylist()
            keys += [np.frombuffer(k, dtype=KEY_TYPE) for k in batch.column(2).to_pylist()]
            counts += batch.column(3).to_pylist()
        if not asked:
            return
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(at, unpacked(counts)).astype(COUNT_TYPE)
        known = sums[(distinct & np.uint64(1) == 0) & (sums > 0)]
        facts = np.array([known.sum(), len(known), (known == 1).sum(), (known == 2).sum()], dtype=COUNT_TYPE)
        schema = ["part", "block", "answer"]
        yield pa.record_batch([pa.array([part], pa.int32()), pa.array([-1]), pa.array([facts.tobytes()], pa.binary())], names=schema)
        ends = np.cumsum([len(k) for k in keys]).tolist()
        for block, k, end in zip(asked, keys, ends):
            answer = packed(sums[at[end - len(k):end]])
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([block]), pa.array([answer], pa.binary())], names=schema)

    requests = blocked.mapInArrow(ask, "part int, block bigint, keys binary, counts binary")
    return relayed(
        requests, parts, lambda sent: sent.repartitionById(parts, F.col("part")).mapInArrow(total, "part int, block bigint, answer binary"),
        hashes="keys", counts=("counts", "answer"))


class Automaton(NamedTuple):
    """Smoothing of the counts: ``discount`` is taken off each known word for the unknown ones,
    and ``prior`` is how many observations a context needs to weigh as much as the root."""

    tokens: int
    words: int
    discount: float
    prior: float

    def root(self, counts: np.ndarray) -> np.ndarray:
        if not self.tokens:
            return np.ones(len(counts))
        return np.where(counts > 0, counts - self.discount, self.discount * self.words) / self.tokens

    def steps(self, tokens: Tokens, counts: np.ndarray, triples: np.ndarray) -> np.ndarray:
        """log10 probability of every token from the state that the two tokens before it lead to.

        ``triples`` says how often each token was seen after these two.
        """
        state, pair = counts[tokens.contexts], counts[tokens.pairs]
        root = self.root(counts[tokens.words])
        failure = self.prior / (state + self.prior)
        word_state = np.where(pair > 0, pair / (state + self.prior) + failure * root, failure * root)
        # A text's first token comes from the state of the start alone.
        state = np.concatenate([[0], counts[tokens.pairs[:-1]]])
        state[state < OFTEN] = 0
        state[tokens.first] = 0
        failure = self.prior / (state + self.prior)
        return np.log10(np.where(triples > 0, triples / (state + self.prior) + failure * word_state, failure * word_state))


def score(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", prior: float = 100.0,
) -> DataFrame:
    """Score every document by a model of those not ``held_out`` (null counts as not).

    Returns ``id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``; the base score is that of single words with one added to each
    count.  Null and blank texts consist of the end token; repeated rows are
    scored alike.  Without training documents every score is 0.
    """
    blocked = grouped(docs, id_col, text_col, F.coalesce(held_out, F.lit(False)), BLOCK)
    parts, texts = parts_for(blocked), ["block", "carried", "sizes", "text"]
    counts = stored(corpus_counts(blocked.select(*texts), parts, words_and_pairs), "counts")
    known = with_answers(blocked.select(*texts), counts.where("block >= 0"))
    longer = stored(corpus_counts(known, parts, frequent_triples).where("block >= 0"), "longer-counts")
    facts = counts.where("block = -1").select("answer").mapInArrow(_sum_facts, "a bigint, b bigint, c bigint, d bigint").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in "abcd"]).first()
    once, twice = facts["c"], facts["d"]
    model = Automaton(facts["a"], facts["b"], min(0.95, max(0.05, once / max(1, once + 2 * twice))), prior)

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tokens = tokens_in(texts_of(row["sizes"], row["text"]))
                of_words, of_triples = ([a for a in row["answers"] if (a["part"] < parts) == short] for short in (True, False))
                found = unpacked(in_order(of_words)).astype(np.float64)
                triples, following = triples_in(tokens, found), np.zeros(len(tokens.words))
                following[triples.ends] = unpacked(in_order(of_triples))[triples.at]
                seen = found[tokens.words]
                per_text = lambda values: np.add.reduceat(values, tokens.first)
                base = np.log10((seen + 1) / (model.tokens + model.words + 1))
                n = len(row["ids"])
                yield pa.record_batch(
                    [pa.array(row["ids"], pa.int64()), pa.array(row["carried"]), pa.array(per_text(np.ones(len(seen), dtype=np.int64))),
                     pa.array(per_text((seen > 0).astype(np.int64))), pa.array(np.full(n, model.tokens), pa.int64()),
                     pa.array(per_text(base)), pa.array(per_text(model.steps(tokens, found, following)))],
                    names=[id_col, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answers = counts.where("block >= 0").unionByName(longer.withColumn("part", F.col("part") + parts))
    joined = with_answers(blocked, answers).select("ids", "carried", "sizes", "text", "answers")
    return joined.mapInArrow(
        traverse, f"`{id_col}` bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def _sum_facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        facts = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=COUNT_TYPE).astype(np.int64).reshape(-1, 4).sum(axis=0)
        yield pa.record_batch([pa.array([x]) for x in facts.tolist()], names=list("abcd"))
