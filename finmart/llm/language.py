"""The language of documents, by fusing several kinds of evidence.

Bayes' rule multiplies what the text says (a model of byte trigrams), the
language that the markup declares, the last label of the address, and a prior
for the host.  How far declarations and address labels can be trusted, and how
hosts differ, is counted over the whole corpus from what the texts say; a host
with few documents falls back to its address label, and that to the corpus.

One more class stands for everything else: other languages, encoded data, random
letters.  It has the letters of the known languages in any order, so a text
belongs to a language only if that language's trigrams explain it better.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.llm.quality_rules import let
from finmart.llm.tables import schema_with, stored, unused_name
from finmart.llm.text import LOWER, Block, as_bytes, blocks

GRAMS = 1 << 16
#: Trigrams of a text count as this many independent ones at most: neighbours repeat each other.
INDEPENDENT = 60.0
#: Each language's trigrams are mixed with so many of texts in no known language.
UNSEEN = 0.1 * GRAMS
#: Bytes of letters in lower case.
LETTERS = np.r_[97:123, 128:256]


def gram_number(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Number below ``GRAMS`` of the trigram of three bytes, given as 32-bit values."""
    return (a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA6B) + c * np.uint32(0xC2B2AE35)) >> np.uint32(16)


def gram_numbers(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Number of the trigram at each place, and whether it lies in a text and holds letters only."""
    data = LOWER[block.data].astype(np.uint32)
    letters = ((data >= 97) & (data <= 122)) | (data >= 0x80)
    return gram_number(data[:-2], data[1:-1], data[2:]), letters[:-2] & letters[1:-1] & letters[2:]


def any_order(shares: np.ndarray) -> np.ndarray:
    """Probability of each trigram where ``LETTERS`` follow each other by chance, as often as ``shares`` say."""
    letters = LETTERS.astype(np.uint32)
    numbers = gram_number(letters[:, None, None], letters[:, None], letters)
    chances = shares[:, None, None] * shares[:, None] * shares
    # A tenth is for letters that no known language has.
    return 0.9 * np.bincount(numbers.ravel(), chances.ravel(), minlength=GRAMS) + 0.1 / GRAMS


def train(docs: DataFrame, text_col: str, label_col: str, max_documents: int) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each trigram in each, from labelled documents.

    A last row of probabilities is for texts in none of them.

    Of each language about ``max_documents`` are used, chosen by a hash of the
    text, and all where there are no more: a rare language is learnt as well in
    a large table as in a small one.
    """
    labelled = docs.where(F.col(label_col).isNotNull()).select(F.col(label_col).alias("label"), F.col(text_col).alias("text"))
    sizes = labelled.groupBy("label").agg(F.count("*").alias("size"))
    share = F.lit(max_documents) / F.col("size")
    chosen = labelled.join(F.broadcast(sizes), "label").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(0).to_pylist()
            for block in blocks(as_bytes(batch.column(1))):
                numbers, whole = gram_numbers(block)
                for i, (a, b) in enumerate(zip(block.starts.tolist(), block.ends.tolist())):
                    total = totals.setdefault(labels[block.first + i], np.zeros(GRAMS + 256, dtype=np.int64))
                    total[:GRAMS] += np.bincount(numbers[a:b][whole[a:b]], minlength=GRAMS)
                    total[GRAMS:] += np.bincount(LOWER[block.data[a:b]], minlength=256)
        for label, total in totals.items():
            # A label without any trigram could not be told from no language.
            used = np.flatnonzero(total) if total[:GRAMS].any() else np.empty(0, dtype=np.int64)
            yield pa.record_batch([pa.array([label] * len(used)), pa.array(used), pa.array(total[used])], names=["label", "gram", "n"])

    # At most one row for each language and trigram number or, above those, byte.
    counts = chosen.mapInArrow(count, "label string, gram bigint, n bigint").groupBy("label", "gram").agg(F.sum("n").alias("n")).toArrow()
    labels = counts.column("label").to_pylist()
    languages = sorted(set(labels))
    table = np.zeros((len(languages), GRAMS + 256))
    place = {x: i for i, x in enumerate(languages)}
    table[[place[x] for x in labels], counts.column("gram").to_numpy()] = counts.column("n").to_numpy()
    table, letters = table[:, :GRAMS], table[:, GRAMS + LETTERS]
    other = any_order((letters / np.maximum(letters.sum(axis=1, keepdims=True), 1)).sum(axis=0) / max(1, len(languages)))
    known = (table + UNSEEN * other) / (table.sum(axis=1, keepdims=True) + UNSEEN)
    return languages, np.log(np.vstack([known, other])).astype(np.float32)


def text_likelihoods(docs: DataFrame, text_col: str, weights: np.ndarray) -> DataFrame:
    """``docs`` in a struct ``row``, with ``letters`` and ``grams`` (trigrams) found, and ``says``: log-likelihood by row of ``weights``."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    kind = rows.schema["row"].dataType

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, grams, says = [], [], []
            for block in blocks(as_bytes(batch.column(1))):
                numbers, whole = gram_numbers(block)
                ends = np.minimum(block.ends, len(numbers))
                total = lambda x: np.diff(np.concatenate([[0.0], np.cumsum(x, dtype=np.float64)])[np.stack([np.minimum(block.starts, ends), ends])], axis=0)[0]
                n = total(whole)
                scale = np.minimum(n, INDEPENDENT) / np.maximum(n, 1)
                says.append(np.stack([total(np.where(whole, w[numbers], 0)) * scale for w in weights], axis=1))
                grams.append(n.astype(np.int64))
                before = np.concatenate([[0], np.cumsum(np.isin(LOWER[block.data], LETTERS))])
                letters.append(before[block.ends] - before[block.starts])
            found = np.concatenate(says) if says else np.empty((0, len(weights)))
            counts = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (letters, grams)]
            yield pa.record_batch([batch.column(0), *counts, pa.array(list(found), pa.list_(pa.float64()))], names=["row", "letters", "grams", "says"])

    return rows.mapInArrow(judge, schema_with("row int, letters bigint, grams bigint, says array<double>", row=kind))


def _normal(logs: Column) -> Column:
    """Probabilities from log-weights, computed against the largest."""
    raised = let(F.array_max(logs), lambda top: F.transform(logs, lambda x: F.exp(x - top)))
    return let(raised, lambda r: let(F.aggregate(r, F.lit(0.0), lambda a, b: a + b), lambda s: F.transform(r, lambda x: x / s)))


def identify(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    declared: Column | None = None,
    suffix: Column | None = None,
    host: Column | None = None,
    max_documents: int = 20_000,
    smoothing: float = 20.0,
    min_confidence: float = 0.5,
) -> DataFrame:
    """``row`` (all columns of the document), ``language, confidence, kept``.

    Trigrams are learnt from about ``max_documents`` labelled documents of each language.
    Evidence that is missing, for all documents or by a null, changes nothing.
    Where a text has letters but no three in a row, the other evidence decides.
    Without that, or without letters (as null and blank texts), a document has no language
    and is not kept, nor is one whose best language stays below
    ``min_confidence``, as for texts in a language that no label names and for
    encoded data.  Repeated rows are judged alike; without labelled
    documents no language is known and nothing is kept.
    """
    languages, weights = train(docs, text_col, label_col, max_documents)
    none = F.lit(None).cast("string")
    if not languages:
        return docs.select(F.struct("*").alias("row"), none.alias("language"), F.lit(0.0).alias("confidence"), F.lit(False).alias("kept"))
    # The last class is for texts in none of the languages.
    each = range(len(weights))
    evidence = {"declared": declared, "suffix": suffix, "host": host}
    extra = unused_name(docs, "_evidence")
    marked = docs.select("*", F.struct(*[(none if e is None else e.cast("string")).alias(n) for n, e in evidence.items()]).alias(extra))
    judged = stored(text_likelihoods(marked, text_col, weights), "text-likelihoods").select(
        F.col("row").dropFields(extra).alias("row"), "letters", "grams", "says", f"row.{extra}.*")
    soft = judged.select(*evidence, _normal(F.col("says")).alias("p")).where("grams > 0")
    sums = [F.sum(F.get("p", F.lit(i))).alias(f"n{i}") for i in each]
    totals = soft.agg(*[F.coalesce(s, F.lit(0.0)).alias(f"n{i}") for i, s in enumerate(sums)]).first()
    seen = sum(totals)
    overall = [(totals[i] + 1) / (seen + len(weights)) for i in each]

    # One row per declared language, address label or host: sums of what the texts say.
    by_declared = soft.where("declared is not null").groupBy(F.col("declared").alias("_declared")).agg(*sums).select(
        "_declared", F.array(*[F.log((F.col(f"n{i}") + 0.5) / (totals[i] + 1)) for i in each]).alias("declares"))
    by_suffix = soft.where("suffix is not null").groupBy(F.col("suffix").alias("_suffix")).agg(*sums)
    by_suffix = by_suffix.select("_suffix", F.array(*[
        (F.col(f"n{i}") + smoothing * overall[i]) / (sum(F.col(f"n{j}") for j in each) + smoothing) for i in each]).alias("of_suffix"))
    by_host = soft.where("host is not null").groupBy(F.col("host").alias("_host")).agg(*sums, F.max("suffix").alias("_of"))
    general = F.array(*map(F.lit, overall))
    by_host = by_host.join(by_suffix, F.col("_of") == F.col("_suffix"), "left").select("_host", F.array(*[
        (F.col(f"n{i}") + smoothing * F.get(F.coalesce("of_suffix", general), F.lit(i))) / (sum(F.col(f"n{j}") for j in each) + smoothing)
        for i in each]).alias("of_host"))

    # Stored, each table's size is known before the join: small ones go to the documents, not the texts to them.
    fused = judged
    if declared is not None:
        fused = fused.join(stored(by_declared, "declared-languages"), F.col("declared") == F.col("_declared"), "left")
    if suffix is not None:
        fused = fused.join(stored(by_suffix, "address-labels"), F.col("suffix") == F.col("_suffix"), "left")
    if host is not None:
        fused = fused.join(stored(by_host, "hosts"), F.col("host") == F.col("_host"), "left")
    given = lambda name, wanted, other: F.coalesce(F.col(name), other) if wanted is not None else other
    prior = given("of_host", host, given("of_suffix", suffix, general))
    nothing = F.array(*[F.lit(0.0)] * len(weights))
    logs = F.array(*[F.get("says", F.lit(i)) + F.log(F.get(prior, F.lit(i))) + F.get(given("declares", declared, nothing), F.lit(i)) for i in each])
    best = F.array_max(F.arrays_zip(F.slice("posterior", 1, len(languages)).alias("p"), F.array(*map(F.lit, languages)).alias("language")))
    others = [F.col(name).isNotNull() for name, e in (("declares", declared), ("of_suffix", suffix), ("of_host", host)) if e is not None]
    told = (F.col("grams") > 0) | ((F.col("letters") > 0) & reduce(or_, others, F.lit(False)))
    return fused.select("row", told.alias("told"), _normal(logs).alias("posterior")).select("row", "told", best.alias("best")).select(
        "row", F.when(F.col("told"), F.col("best.language")).alias("language"), F.when(F.col("told"), F.col("best.p")).alias("confidence"),
        (F.col("told") & (F.col("best.p") >= min_confidence)).alias("kept"))


def declared_in(html: Column) -> Column:
    """The language that a page declares for itself, without its region; null if it doesn't."""
    found = F.regexp_extract(html, r"""(?is)<html[^>]*?\slang\s*=\s*["']?([a-z]{2,3})\b""", 1)
    return F.lower(F.nullif(found, F.lit("")))


def visible_text(html: Column) -> Column:
    """What a page says, without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def suffix_of(host: Column) -> Column:
    """The last label of a host name; null for a host without one."""
    return F.nullif(F.regexp_extract(host, r"\.([^.]+)$", 1), F.lit(""))
