"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import base64
import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from finmart.llm import archives, bpe, exchange, language, mixing, quality_rules, repeats, scoring, simhash, token_files, winnowing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, source string, lang string, block long, size long"


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, odd characters, empty and null texts."""
    rnd = random.Random(4)
    words = ["tide", "Harbour", "of", "the", "naïve", "漢字", "co-op", "it's", "#1", "😀", "and", "salt"]
    say = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    shared = say(40)
    texts = [say(rnd.randint(1, 90)) + ".\n" + (shared if i % 5 == 0 else say(5)) for i in range(60)]
    texts += texts[:6] + [texts[7] + " end", texts[8] + "  ", "", None, "   \n\t", "a" * 5000, "x  \ny\r\n\x0bz", "<|endoftext|> b"]
    return [(3 * i + 1, t, [None, "a", "b", "c"][i % 4], "en", i, 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Extra columns have names that the operators use inside."""
    return spark.createDataFrame(rows, COLUMNS).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def lower(text):
    return (text or "").encode().lower().decode()


def test_quality_measures(docs, rows, empty):
    found = {r.doc_id: r for r in quality_rules.clean_lines(docs).collect()}
    for i, text, *_ in rows:
        text, r = text or "", found[i]
        words = WORD.findall(text)
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        often = Counter(windows)
        covered = {k for j, w in enumerate(windows) if often[w] > 1 for k in (j, j + 1, j + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert not (r.kept and r.base_failed)
    assert quality_rules.clean_lines(empty).count() == 0


def test_navigation_lines_reject_a_document(spark):
    prose = "The harbour lay still while gulls turned above the boats and men mended nets. " * 2
    varied = " ".join(f"{w}{i}" for i, w in enumerate(prose.split() * 2)) + "."
    bars = " | ".join(f"Link{i}" for i in range(60))
    found = quality_rules.clean_lines(spark.createDataFrame([(1, varied), (2, bars), (3, varied + "\n" + "Home | News | Help")], "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in found.collect()} == {1: True, 2: False, 3: True}


def test_mix_reaches_targets_and_agrees_on_reruns(spark, docs, empty):
    many = spark.range(6000).selectExpr("id AS doc_id", "repeat('w ', int(id % 9)) AS text", "array('a', 'b', 'c', null)[int(id % 4)] AS source")
    plan = mixing.with_copies(many).collect()
    total = sum(r.size for r in plan)
    by_target = {r.target: r for r in plan}
    assert sum(by_target) == pytest.approx(total) or len(by_target) == 3
    taken = Counter()
    for r in plan:
        assert r.copies <= 3
        taken[r.target] += r.size * r.copies
    of_target = Counter(r.target for r in {(x.doc_id % 4): x for x in plan}.values())
    assert all(abs(taken[t] - n * t) < 0.08 * n * t for t, n in of_target.items())
    assert sorted(plan) == sorted(mixing.with_copies(many.repartition(7)).collect())
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in mixing.with_copies(docs).collect())
    assert mixing.mix_sources(empty).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 1)], "source string, size long")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a and the null source are full at 30 and 3; b and c share the rest 2 to 1.
    assert targets == pytest.approx({"a": 30, None: 3, "b": 1978 * 2 / 3, "c": 1978 / 3})


def test_window_minima_take_the_rightmost():
    rng = np.random.default_rng(1)
    for _ in range(100):
        v, w = rng.integers(0, 4, rng.integers(1, 50)), int(rng.integers(1, 20))
        want = {max(range(i, min(i + w, len(v))), key=lambda j: (-v[j], j)) for i in range(max(1, len(v) - w + 1))}
        assert want == set(winnowing.window_minima(v, w).tolist())


def test_edited_texts_follow_id_order(docs, rows, empty):
    for size in (1000, 1 << 25):
        found = {r.doc_id: r for r in winnowing.compare_edited(docs, range_bytes=size).collect()}
        for (i, text, *_), (_, after, *_) in zip(rows, rows[1:] + rows[:1]):
            text, after = text or "", after or ""
            cut = len(text) // 4
            assert found[i].edited_sha256 == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
    assert winnowing.compare_edited(empty).count() == 0


def test_near_duplicate_groups(docs, rows, empty):
    marks = {}
    for i, text, *_ in rows:
        words = WORD.findall(lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j:j + 3]).encode(), 42) for j in range(max(1, len(words) - 2))] if words else []
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in marks}
    for _ in range(len(marks)):
        group = {i: min(group[j] for j in marks if (marks[i] ^ marks[j]).bit_count() <= 2) for i in marks}
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (marks[i], group[i]) for i in marks}
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("fan", [exchange.FAN, 3])
def test_scores_equal_the_formula(docs, rows, empty, monkeypatch, fan):
    monkeypatch.setattr(exchange, "FAN", fan)
    monkeypatch.setattr(scoring, "BLOCK", 3000)
    monkeypatch.setattr(exchange, "PART_BYTES", 4000)
    held = {i for i, *_ in rows if i % 7 == 2}
    tokens = {i: [*WORD.findall(lower(t)), None] for i, t, *_ in rows}
    words = Counter(w for i, t in tokens.items() if i not in held for w in t)
    pairs = Counter(p for i, t in tokens.items() if i not in held for p in zip([None, *t], t))
    triples = Counter(p for i, t in tokens.items() if i not in held for p in zip([None, *t], t, t[1:]))
    n, v = sum(words.values()), len(words)
    once, twice = (sum(c == k for c in words.values()) for k in (1, 2))
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    root = lambda w: (words[w] - discount if w in words else discount * v) / n
    found = scoring.score(docs, F.col("doc_id") % 7 == 2).collect()
    assert len(found) == len(rows)
    for r in found:
        t = tokens[r.doc_id]
        after_one = [(pairs[a, b] + 100 * root(b)) / (words[a] + 100) for a, b in zip([None, *t], t)]
        # Pairs seen once have no state, and no state has an arc that ends in one.
        after_two = [((pairs[x[1:]] > 1) * triples[x] + 100 * p) / (pairs[x[:2]] + 100) if pairs[x[:2]] > 1 else p for x, p in zip(zip([None, *t], t, t[1:]), after_one[1:])]
        assert r.score == pytest.approx(sum(map(math.log10, [after_one[0], *after_two])))
        assert r.base_score == pytest.approx(sum(math.log10((words[w] + 1) / (n + v + 1)) for w in t))
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(w in words for w in t), n)
    assert scoring.score(empty, F.lit(False)).count() == 0


def test_messages_grow_with_the_text_and_answers_return(spark, monkeypatch):
    monkeypatch.setattr(exchange, "FAN", 4)
    rng, forwarded = np.random.default_rng(2), []

    def echo(sent):
        forwarded.append(sent.count())
        return sent.selectExpr("part", "block", "hashes AS answer")

    for blocks in (40, 80):
        sent = []
        for block in range(blocks):
            hashes = np.sort(rng.integers(0, 2**64, 200, dtype=np.uint64))
            sent += [(p, block, bytearray(hashes[a:b].tobytes())) for p, a, b in exchange.cut_by_hash(hashes, exchange.ranges_for(blocks))]
        messages = spark.createDataFrame(sent, "part int, block long, hashes binary")
        answers = exchange.relayed(messages, blocks, echo, hashes="hashes").collect()
        assert sorted((r.part, r.block, bytes(r.answer)) for r in answers) == sorted((p, b, bytes(h)) for p, b, h in sent)
    assert forwarded[1] < 2.2 * forwarded[0]


@pytest.mark.parametrize("crowded, fan", [(repeats.CROWDED, exchange.FAN), (2, exchange.FAN), (2, 3)])
def test_repeats_go_from_later_documents(spark, docs, rows, empty, monkeypatch, crowded, fan):
    monkeypatch.setattr(exchange, "FAN", fan)
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(exchange, "PART_BYTES", 3000)
    monkeypatch.setattr(repeats, "BLOCK", 2000)
    first = {}
    for i, text, *_ in rows:
        raw = (text or "").encode()
        for p in range(len(raw) - 49):
            first[raw[p:p + 50]] = min(first.get(raw[p:p + 50], i), i)
    found = {r.doc_id: r for r in repeats.without_repeats(docs, keep=("block", "source")).collect()}
    for i, text, source, _, block, _ in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for p in range(len(raw) - 49):
            if first[raw[p:p + 50]] < i:
                gone[p:p + 50] = [True] * 50
        r = found[i]
        assert bytes(r.kept) == bytes(b for b, g in zip(raw, gone) if not g)
        assert (r.n_removed, r.n_spans) == (sum(gone), sum(g and not h for g, h in zip(gone, [False, *gone])))
        assert (r.block, r.source) == (block, source)
    for r in repeats.without_repeats(docs, whole_characters=True).collect():
        bytes(r.kept).decode()
    assert repeats.without_repeats(empty).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_library(docs, rows, name):
    path = tokenizer_path(name)
    library = Tokenizer.from_file(path)
    found = {r.doc_id: r for r in bpe.encode_and_decode(docs, path).collect()}
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (found[i].ids, found[i].decoded) == (ids, library.decode(ids, skip_special_tokens=False))
    rnd = random.Random(1)
    for leaf, window in ((5, 2), (40, 8)):
        tree = bpe.TreeEncoder(library, leaf, window)
        for n in (0, 1, 30, 700):
            text = "".join(rnd.choice("abé漢!'sltre1😀") for _ in range(n))
            assert tree.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_encoder_remembers_short_stretches_only():
    encoder = bpe.TextEncoder(tokenizer_path("word_bpe_49k.json"))
    # Made-up text without spaces, different in each document.
    unsplit = ["".join(chr(0x4E00 + (i * 37 + j * j) % 5000) for j in range(400)) for i in range(50)]
    for text in unsplit:
        found = encoder.encode([text.encode(), b"two words"])
        assert found[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder.keys) == 2 and len(encoder.ids) < 10


def test_code_is_the_best_of_its_length():
    rng = np.random.default_rng(0)
    for n in (1, 2, 300, 5000):
        counts = (rng.pareto(0.4, n) * 3 + 1).clip(1, 1e12).astype(np.int64)
        lengths = token_files.code_lengths(counts)
        assert 1 <= lengths.min() and lengths.max() <= token_files.MAX_BITS
        assert n == 1 or (2.0 ** -lengths.astype(float)).sum() == 1
        order, starts = token_files.canonical_codes(lengths)
        codes = np.zeros(n, dtype=np.int64)
        codes[order] = starts
        ids = rng.integers(0, n, 3000)
        coded, offsets = token_files.pack(ids, lengths, codes)
        assert (token_files.Decoder(lengths).unpack(coded, offsets, len(ids)) == ids).all()


def test_token_files_hold_every_document(spark, docs, rows, empty, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    library, start, want = Tokenizer.from_file(path), 0, set()
    for i, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want.add((i, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    token_files.write(token_files.tokenize(docs, path, 50_257), f"{tmp_path}/files", 50_257, file_tokens=2000)
    assert {tuple(r) for r in token_files.read(spark, f"{tmp_path}/files").collect()} == want
    assert token_files.write_and_read(empty, path, 50_257).count() == 0


def test_archives_keep_payloads_and_refer_to_repeats(spark):
    def arc(version, url, block, date="20010203040506"):
        own = f"{version} 0 Made up\nfields\n".encode()
        more = b" 200 - - 0 a.arc" if version == 2 else b""
        head = f"{url} 192.0.2.1 {date} text/html".encode() + more + f" {len(block)}\n".encode()
        return b"filedesc://a.arc 0.0.0.0 20010101000000 text/plain %d\n" % len(own) + own + b"\n" + head + block + b"\n"

    http = lambda x: b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + x
    payloads = {1: b"one\r\n\r\nWARC/1.1\r\n", 2: b"", 3: b"same", 4: b"same", 5: b""}
    files = [(k, arc(1 + k % 2, f"http://a.example/{k} x", http(p))) for k, p in payloads.items()] + [(6, None), (7, b"not an archive\n")]
    found = {int(r.key): r for r in archives.convert(spark.createDataFrame(files, "key long, content binary"), "key").collect()}
    latest = {p: k for k, p in payloads.items()}
    assert found.keys() == payloads.keys()
    for k, p in payloads.items():
        r, repeated = found[k], latest[p] != k
        assert (r.payload_bytes, r.payload_digest) == (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", str(latest[p])) if repeated else ("response", None))
    assert archives.warc_date("199702") == "1997-02-01T00:00:00Z"


def test_language_on_held_out_texts_and_by_other_evidence(spark, empty):
    rnd = random.Random(2)
    # Made-up words of two invented languages.
    parts = {"xa": ["lo", "ra", "mi", "ko", "ta"], "xb": ["sch", "ent", "urg", "pf", "eck"]}
    say = lambda k, n: " ".join("".join(rnd.choice(parts[k]) for _ in range(3)) for _ in range(n))
    rows = [(i, say(k, 20), k if i < 200 else None, f"{k}.example", k) for i in range(400) for k in [("xa", "xb")[i % 2]]]
    rows += [(900, "a b", None, "xb.example", "xb"), (901, None, None, None, None), (902, "12 34", None, "xa.example", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string, declared string")
    found = {r.row.doc_id: r for r in language.identify(table, declared=F.col("declared"), host=F.col("host")).collect()}
    text_only = language.identify(table.drop("host", "declared")).where("row.doc_id between 200 and 399").collect()
    assert all(r.language == ("xa", "xb")[r.row.doc_id % 2] and r.kept for r in text_only)
    assert all(found[i].kept for i in range(400))
    assert not found[901].kept and found[902].language is None
    assert language.identify(empty).count() == 0


def test_texts_in_no_labelled_language_are_rejected(spark):
    rnd = random.Random(5)
    # Made-up sentences from common words of two languages; the other texts are made up too.
    words = {"en": "the people of this town have been waiting for their ship that should bring them bread and water from another country",
             "es": "los hombres de esta ciudad esperan el barco que debe traer pan y agua desde otro lugar para todas las familias"}
    say = lambda k: " ".join(rnd.choices(words[k].split(), k=40))
    other = ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan, ja heille on annettu järki ja omatunto.",
             "Все люди рождаются свободными и равными в своем достоинстве и правах.", "人人生而自由,在尊严和权利上一律平等。",
             base64.b64encode(rnd.randbytes(300)).decode(), " ".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40))]
    rows = [(i, say(k), k if i < 200 else None, "h") for i in range(240) for k in [("en", "es")[i % 2]]]
    rows += [(1000 + i, t, None, "h") for i, t in enumerate(other)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string")
    for evidence in ({}, {"declared": F.col("lang"), "host": F.col("host")}):
        found = {r.row.doc_id: r for r in language.identify(table, **evidence).collect()}
        assert all(found[i].kept and found[i].language == ("en", "es")[i % 2] for i in range(240))
        assert not any(found[1000 + i].kept for i in range(len(other)))


def test_rare_languages_are_learnt_from_all_their_documents(spark):
    # Made-up texts: one label has 3 of 2,003 documents.
    rows = [(f"common words {i}", "common") for i in range(2000)] + [(f"seldom heard {i}", "rare") for i in range(3)]
    languages, weights = language.train(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", max_documents=20)
    assert languages == ["common", "rare"] and len(weights) == 3


def test_other_evidence_decides_on_texts_of_few_letters(spark):
    # Made-up texts.
    rows = [(i, f"{w} {w} {i}", k, k) for i in range(60) for w, k in [(("harbour", "en"), ("ciudad", "es"))[i % 2]]]
    rows += [(100, "A.", "es", "es"), (101, "De", None, "en"), (102, "A.", None, None), (103, "12", "es", "es"), (104, "Re.", "en", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string")
    found = {r.row.doc_id: (r.language, r.kept) for r in language.identify(table, declared=F.col("lang"), host=F.col("host")).collect()}
    assert [found[i] for i in range(100, 105)] == [("es", True), ("en", True), (None, False), (None, False), ("en", True)]


def test_only_documents_that_lose_their_text_go(spark):
    # Made-up texts: the second is a copy of the first.
    passage = "a passage of more than fifty bytes that two documents have"
    rows = [(1, passage, "s", len(passage)), (2, passage, "s", len(passage)), (3, "", "s", 0), (4, None, "s", None)]
    left = corpus_pipeline.without_shared_passages(spark, spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long"), "")
    assert sorted(map(tuple, left.collect())) == [rows[0], *rows[2:]]


def test_surroundings_of_a_crowded_anchor_spread_over_parts(spark, monkeypatch):
    monkeypatch.setattr(exchange, "PART_BYTES", 4000)
    monkeypatch.setattr(repeats, "CROWDED", 20)
    rnd = random.Random(3)
    # Made-up texts: one passage with different letters around it in each.
    say = lambda: "".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=60))
    texts = spark.createDataFrame([(i, say() + "a passage that all of these documents have in common, word for word" + say()) for i in range(300)],
                                  "doc_id long, text string").repartition(4)
    blocked = exchange.grouped(texts, "doc_id", "text", F.struct(F.lit(0).alias("_")), 4000)
    parts = exchange.parts_for(blocked)
    sent = repeats._rows_to_compare(blocked, repeats._shared_anchors(blocked, parts, 50, 26), parts, 50, 26).where("part >= 0")
    sizes = [r.n for r in sent.groupBy("part").agg(F.sum(F.length("ids") / 8).alias("n")).collect()]
    assert len(sizes) > parts / 2 and max(sizes) < 4 * sum(sizes) / len(sizes)


def test_text_blocks_are_stored_a_few_to_a_row_group(spark):
    """Readers hold a row group's rows at once, so many large blocks in one would fill an executor."""
    docs = spark.range(60, numPartitions=1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 40).alias("text"))
    blocked = exchange.grouped(docs, "doc_id", "text", F.lit(0), 200)
    files = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in blocked.inputFiles()]
    groups = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(groups) == 60 and max(groups) <= 4
