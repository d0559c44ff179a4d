"""Ranked search for texts by their words, skipping what can't rank high.

Documents are indexed in segments.  For each term a segment holds the documents
that have it and what it adds to their scores, with the highest such impact.
For pairs of terms that queries ask for together, it also holds the joint
maximum: the highest impact of both in one document that has both.

A query's terms come in pairs.  No document of a segment gets more from a pair
than its joint maximum or, with one term only, the higher of the two impacts.
That is mostly less than both maxima together.  Pairs whose bounds add up to
less than the k-th best score so far can't bring in a document on their own, so
only the other terms' documents are looked at, and each only as long as
the bounds of what is left can lift it to that score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.llm.tables import stored
from finmart.llm.text import as_bytes, term_lists

SEGMENT_BYTES, SEGMENT_DOCUMENTS = 8 << 20, 4096
#: Text of the queries answered at once; more go in several turns.
QUERY_BYTES = 1 << 20
#: Stands for a missing document id, which comes after all others.
LAST = (1 << 63) - 1


def terms_of(text: str | None) -> set[bytes]:
    return {t for terms in term_lists((text or "").encode()) for t in terms}


class Statistics(NamedTuple):
    """Documents with a term, their terms with repeats, and documents by term asked for."""

    documents: int
    terms: int
    having: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) for df in self.having.tolist()], dtype=np.int64)

    def impacts(self, tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What one unit of weight adds to a document of ``length`` terms that has a term ``tf`` times."""
        # In Python's integers where 64 bits could overflow.
        wide = 50 * int(length.max(initial=0)) * self.documents >= 1 << 63
        size = 50 + (50 * (length.astype(object) if wide else length) * self.documents // max(1, self.terms)).astype(np.int64)
        return 1_000_000_000 * tf // (1000 * tf + 20 * size)


def segments(docs: DataFrame, vocabulary: list[bytes], id_col: str, text_col: str) -> DataFrame:
    """``ids, lengths, term, doc, tf``: documents in segments, and where the terms of the vocabulary are in them.

    Places are in order of term, then document.
    """
    number = {t: i for i, t in enumerate(vocabulary)}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, found, size = [], [], [], 0

        def segment() -> pa.RecordBatch:
            places = np.array(found, dtype=np.int64).reshape(-1, 3)
            places = places[np.lexsort((places[:, 1], places[:, 0]))].astype("<i4")
            return pa.record_batch(
                [pa.array([ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                 *[pa.array([places[:, i].tobytes()], pa.binary()) for i in range(3)]], names=["ids", "lengths", "term", "doc", "tf"])

        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
                if ids and (len(ids) == SEGMENT_DOCUMENTS or size + len(text) > SEGMENT_BYTES):
                    yield segment()
                    ids, lengths, found, size = [], [], [], 0
                n, counts = 0, Counter()
                for terms in term_lists(text):
                    n += len(terms)
                    counts.update(map(number.get, terms))
                counts.pop(None, None)
                found += [(t, len(ids), tf) for t, tf in counts.items()]
                ids.append(LAST if i is None else i)
                lengths.append(n)
                size += len(text)
        if ids:
            yield segment()

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        index, "ids array<bigint>, lengths array<bigint>, term binary, doc binary, tf binary")


def statistics(parts: DataFrame, n_terms: int) -> Statistics:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places are for the numbers of documents and of terms.
        total = np.zeros(n_terms + 2, dtype=np.int64)
        for batch in batches:
            for lengths, term in zip(batch.column(0), batch.column(1).to_pylist()):
                n = lengths.values.to_numpy()
                total[:-2] += np.bincount(np.frombuffer(term, dtype="<i4"), minlength=n_terms)
                total[-2:] += [(n > 0).sum(), n.sum()]
        yield pa.record_batch([pa.array(np.arange(n_terms + 2)), pa.array(total)], names=["place", "n"])

    total = np.zeros(n_terms + 2, dtype=np.int64)
    for row in parts.select("lengths", "term").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).collect():
        total[row.place] = row.n
    return Statistics(int(total[-2]), int(total[-1]), total[:-2])


class Postings(NamedTuple):
    """Documents that have a term, in order, and what it adds to the score of each."""

    docs: np.ndarray
    impacts: np.ndarray

    def of(self, wanted: np.ndarray) -> np.ndarray:
        """Impacts on the documents ``wanted``, 0 for those without the term."""
        if not len(self.docs):
            return np.zeros(len(wanted), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.docs, wanted), len(self.docs) - 1)
        return np.where(self.docs[at] == wanted, self.impacts[at], 0)


def postings_of(starts: bytes, doc: bytes, impact: bytes) -> list[Postings]:
    cuts = np.frombuffer(starts, dtype="<i4")[1:-1]
    return list(map(Postings, np.split(np.frombuffer(doc, dtype="<i4"), cuts), np.split(np.frombuffer(impact, dtype="<i8"), cuts)))


def joint_maximum(a: Postings, b: Postings) -> int:
    """The highest sum of both impacts in a document of the intersection, 0 if that is empty."""
    a, b = sorted((a, b), key=lambda p: len(p.docs))
    other = b.of(a.docs)
    return int((a.impacts + other)[other > 0].max(initial=0))


def with_impacts(parts: DataFrame, stats: Statistics, pairs: list[tuple[int, int]]) -> DataFrame:
    """The index: ``ids, starts, doc, impact``, the maximum by term, and the joint maximum by pair."""
    weights = stats.weights()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                lengths = batch.column(1)[i].values.to_numpy()
                term, doc, tf = (np.frombuffer(batch.column(j)[i].as_py(), dtype="<i4") for j in (2, 3, 4))
                impact = (weights[term] * stats.impacts(tf.astype(np.int64), lengths[doc])).astype("<i8")
                starts = np.searchsorted(term, np.arange(len(weights) + 1)).astype("<i4").tobytes()
                lists = postings_of(starts, doc.tobytes(), impact.tobytes())
                highest = np.array([p.impacts.max(initial=0) for p in lists], dtype="<i8")
                joint = np.array([joint_maximum(lists[a], lists[b]) for a, b in pairs], dtype="<i8")
                yield pa.record_batch(
                    [batch.column(0).slice(i, 1), *[pa.array([x], pa.binary()) for x in (starts, doc.tobytes(), impact.tobytes(), highest.tobytes(), joint.tobytes())]],
                    names=["ids", "starts", "doc", "impact", "highest", "joint"])

    return parts.mapInArrow(build, "ids array<bigint>, starts binary, doc binary, impact binary, highest binary, joint binary")


class Best:
    """The ``k`` best documents of a query so far."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    @property
    def needed(self) -> int:
        """The score that a document needs to get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]


def look_through(lists: list[Postings], units: list[tuple[int, ...]], bounds: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Add a segment's documents to ``best``; no document gets more than ``bounds`` from each of the ``units`` of terms."""
    order = np.argsort(bounds, kind="stable")
    # The most that a document can get from the lowest units together.
    reach = np.cumsum(bounds[order])
    optional = int(np.searchsorted(reach, best.needed))
    if optional == len(order):
        return
    scores = np.zeros(len(ids), dtype=np.int64)
    for u in order[optional:]:
        for t in units[u]:
            scores[lists[t].docs] += lists[t].impacts
    found = np.flatnonzero(scores)
    scores = scores[found]
    for i in range(optional - 1, -1, -1):
        able = scores + reach[i] >= best.needed
        found, scores = found[able], scores[able]
        for t in units[order[i]]:
            scores = scores + lists[t].of(found)
    good = scores >= best.needed
    best.add(ids[found[good]], scores[good])


def search(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", query_col: str = "text", k: int = 50,
) -> DataFrame:
    """``item, rank, id, score``: the ``k`` best documents of every query with a score above 0.

    Ids are integers.  Equal scores go by ascending document id, missing ids
    last.  Queries with the same id are one, with the terms of all; null texts
    have no terms and find nothing.  Repeated documents are found as often as
    they are there.
    """
    asked = queries.select(F.col(item_col).cast("long").alias("item"), F.col(query_col).alias("text"))
    turns = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    answers = []
    for turn in range(turns):
        items: dict[int | None, set[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item"), F.lit(turns)) == turn).collect():
            items.setdefault(row.item, set()).update(terms_of(row.text))
        answers.append(_search(docs, items, id_col, text_col, k))
    in_order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    return reduce(DataFrame.unionByName, answers).withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k).select(
        F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")


def _search(docs: DataFrame, items: dict[int | None, set[bytes]], id_col: str, text_col: str, k: int) -> DataFrame:
    """The ``k`` best documents of every item in each task's share of the index."""
    vocabulary = sorted(set().union(*items.values()))
    parts = stored(segments(docs, vocabulary, id_col, text_col), "segments")
    stats = statistics(parts, len(vocabulary))
    weights, number = stats.weights(), {t: i for i, t in enumerate(vocabulary)}
    # Terms of like weight make a pair: those whose bounds are low are skipped together.
    ranked = [sorted((number[t] for t in terms if weights[number[t]] > 0), key=lambda t: (weights[t], t)) for terms in items.values()]
    units = [[tuple(terms[i:i + 2]) for i in range(0, len(terms), 2)] for terms in ranked]
    pairs = sorted({u for of_query in units for u in of_query if len(u) == 2})
    index = stored(with_impacts(parts, stats, pairs), "term-index")
    place = {p: i for i, p in enumerate(pairs)}
    # Where the bounds of each unit are among the maxima of terms and, after them, of pairs.
    sources = [np.array([[u[0], u[-1], len(vocabulary) + place[u] if len(u) == 2 else u[0]] for u in of_query], dtype=np.int64).reshape(-1, 3)
               for of_query in units]
    names = list(items)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in names]
        for batch in batches:
            for i in range(len(batch)):
                ids = batch.column(0)[i].values.to_numpy()
                starts, doc, impact, highest, joint = (batch.column(j)[i].as_py() for j in range(1, 6))
                lists = postings_of(starts, doc, impact)
                maxima = np.frombuffer(highest + joint, dtype="<i8")
                for of_query, source, b in zip(units, sources, best):
                    if of_query:
                        look_through(lists, of_query, maxima[source].max(axis=1), ids, b)
        for name, b in zip(names, best):
            yield pa.record_batch(
                [pa.array([name] * len(b.ids), pa.int64()), pa.array([None if i == LAST else i for i in b.ids.tolist()], pa.int64()), pa.array(b.scores)],
                names=["item", "doc", "score"])

    return index.mapInArrow(answer, "item bigint, doc bigint, score bigint")
