"""Every stage of the corpus pipeline, and mixing, archives and languages, on odd rows made up for the tests."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from finmart.llm import archives, language, mixing

#: Extra columns have names that the stages and their operators use inside.
CLASHING = ["_key", "_first", "_has_text", "_row", "_evidence", "row", "key", "first", "kept", "n_removed", "n_bytes", "_id", "size", "copies", "target",
            "columns", "has_text", "fingerprint", "component_id", "with.dot"]


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(6)
    say = lambda n: " ".join(f"{w}{rnd.randrange(10_000)}" for w in ["harbour", "tide", "salt", "mast", "keel", "rope"] * n)
    texts = [say(5 + i % 7) for i in range(40)]
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (50, texts[5], "en", "a", len(texts[5])), (51, None, "en", "a", None), (52, "", None, None, 0), (None, say(6), "en", "b", 1), (53, " \n", "en", "b", 2)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return made.select("*", *[F.concat(F.lit(f"{c} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))).alias(c) for c in CLASHING])


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1], ids=[n for n, _ in corpus_pipeline.STAGES[:-1]])
def test_stages_return_the_columns_they_were_given(spark, docs, name, stage):
    left = stage(spark, docs, "")
    assert left.columns == docs.columns
    rows = left.collect()
    assert len(rows) > 30
    for r in rows:
        assert all(r[c] == f"{c} of {'-' if r.doc_id is None else r.doc_id}" for c in CLASHING)
    ids = Counter(r.doc_id for r in rows)
    expected = {  # repeated row, copy, null text, empty text, missing id, blank text
        "language": [3, 1, 0, 0, 1, 0],
        "near-duplicates": [1, 0, 1, 0, 1, 0],
        "shared passages": [3, 0, 1, 1, 1, 1],
    }
    if name in expected:
        assert [ids[i] for i in (3, 50, 51, 52, None, 53)] == expected[name]
    assert stage(spark, docs.limit(0), "").count() == 0


def test_tokens_stand_for_the_texts(spark, docs):
    found = {r.doc_id: r for r in corpus_pipeline.as_tokens(spark, docs, "").collect()}
    assert found[51].n_tokens == found[52].n_tokens == 0 and found[51].decoded == ""
    assert found[1].n_tokens == len(found[1].ids) > 0
    assert corpus_pipeline.as_tokens(spark, docs.limit(0), "").count() == 0


def test_small_sources_come_near_their_targets(spark):
    """With few documents a single draw misses by far; also without ids, where the texts decide."""
    for doc_id in ("id", "cast(null as bigint)"):
        many = spark.range(90).selectExpr(f"{doc_id} AS doc_id", "concat(id, repeat(' w', int(20 + id % 30)))  AS text", "array('a', 'b', 'c')[int(id % 3)] AS source")
        taken, target = Counter(), {}
        for r in mixing.with_copies(many, keep=["source"]).collect():
            taken[r.source] += r.size * r.copies
            target[r.source] = r.target
        assert all(abs(taken[s] - t) < 0.05 * t for s, t in target.items())


def test_repeated_archive_rows_revisit_one_response(spark):
    arc = lambda body: b"http://a.example/ 192.0.2.1 20010203040506 text/html %d\n" % len(body) + body + b"\n"
    files = [(1, arc(b"same")), (2, arc(b"same")), (2, arc(b"same")), (1, arc(b"same")), (3, arc(b"other"))]
    path = archives.scratch_dir(spark, "warc")
    archives.write_warc(spark.createDataFrame(files, "key long, content binary").coalesce(1), path, "key", compression="none")
    found = Counter((r.key, r.record_type, r.refers_to) for r in archives.read_warc(spark, path).collect())
    assert found == {("1", "revisit", "2"): 2, ("2", "revisit", "2"): 1, ("2", "resource", None): 1, ("3", "resource", None): 1}
    ids = [fields["warc-record-id"] for f in sorted(os.listdir(path.removeprefix("file:"))) if f.startswith("part")
           for fields, _ in archives.warc_records(open(os.path.join(path.removeprefix("file:"), f), "rb").read())]
    assert len(set(ids)) == 5


def test_languages_by_markup_address_and_host(spark):
    """Wrong, missing and conflicting declarations: the text wins where it says enough."""
    words = {"en": "the people of this town have been waiting for their ship that should bring them bread", "es": "los hombres de esta ciudad esperan el barco que debe traer pan y agua"}
    rows = [(i, words[k], k, None, None, None) for i in range(100) for k in [("en", "es")[i % 2]]]
    rows += [(200 + i, words[k], None, k, k, f"{k}.example") for i in range(60) for k in [("en", "es")[i % 2]]]
    odd = {300: ("es", words["es"], "en", "es", "es.example"), 301: ("es", words["es"], None, None, None), 302: ("es", "El.", None, "es", None),
           303: ("en", "No.", "en", "en", None), 304: (None, "No.", None, None, None), 305: ("en", "No.", None, None, "en.example")}
    rows += [(i, text, None, declared, suffix, host) for i, (_, text, declared, suffix, host) in odd.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, declared string, suffix string, host string")
    found = {r.row.doc_id: r.language for r in language.identify(table, declared=F.col("declared"), suffix=F.col("suffix"), host=F.col("host")).collect()}
    assert {i: found[i] for i in odd} == {i: x[0] for i, x in odd.items()}


def test_parts_of_pages(spark):
    html = """<!DOCTYPE html><HTML class="a" lang='fr-CA'><head><style>p {}</style><script>let a = "<p>";</script></head><body><!-- x
        --><p>Bonjour <b>vous</b></p></body></html>"""
    page = spark.createDataFrame([(html, "a.example.fr"), ("<p>x</p>", "localhost"), (None, None)], "html string, host string")
    rows = page.select(language.declared_in(F.col("html")), F.trim(F.regexp_replace(language.visible_text(F.col("html")), r"\s+", " ")), language.suffix_of(F.col("host"))).collect()
    assert list(map(tuple, rows)) == [("fr", "Bonjour vous", "fr"), (None, "x", None), (None, None, None)]
