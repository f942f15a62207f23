"""Fill-in-the-middle texts against plain Python, and the mix against its targets."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from retail_insight.llm import infilling, mixing

ODD_TEXTS = [None, "", "\n", "\n\n\n", "no break", "one\n", "one\ntwo", "one\r\ntwo\n\nthree", "é\n漢字 😀\nx", "a<\nP>\n<\n", "has <M> in it\nx", "$1 \\ $\n{2}\n",
             "tab\there\n \n"]


def lines_cut(doc_id, text):
    """(n, form, prefix, middle, suffix) by the stated rule, in plain Python."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, None
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    return len(units), "spm" if h[3] % 100 < 50 else "psm", "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])


def test_infilled_texts_match_plain_python_and_can_be_restored(spark):
    texts = ODD_TEXTS * 8 + ["line\n" * 50_000 + "end", "x" * 2_000_000]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, found string")
    made = infilling.infill(docs).select("row.*", F.col("found").alias("made"), infilling.restored(F.col("found.output"), F.col("found.form")).alias("back")).collect()
    assert len(made) == len(texts) and made[0]["found"] == "clash"
    for r in made:
        m, text = r["made"], r["text"] or ""
        n, form, prefix, middle, suffix = lines_cut(r["doc_id"], text)
        assert (m["n"], m["form"], m["prefix"], m["middle"], m["suffix"]) == (n, form, prefix, middle, suffix)
        assert m["output"] == {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert r["back"] == text
    assert {r["made"]["form"] for r in made} == {"plain", "psm", "spm"}


def test_share_of_rearranged_texts_and_empty_table(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = {r["form"]: r["count"] for r in infilling.infill(docs, percent=30, suffix_first_percent=10).groupBy("found.form").count().collect()}
    assert 1300 < forms["plain"] < 1500 and forms["spm"] < forms["psm"] / 4
    assert infilling.infill(docs.limit(0)).count() == 0


def test_words_are_counted_like_a_pattern_search(spark):
    texts = [None, "", " ", "a", " a", "a ", "\t a\x0bb \n c\x0c", "é 漢字 x 😀", "w " * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "k long, text string").select("k", mixing.word_count(F.col("text")).alias("n")).collect()
    assert {r["k"]: r["n"] for r in rows} == {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in enumerate(texts)}


def test_weights_follow_the_order_of_sources(spark):
    docs = spark.createDataFrame([(s,) for s in ["b", None, "a", "é", "Z", "", "b", "~"]], "source string")
    assert {r["source"]: r["weight"] for r in mixing.repeating_weights(docs).collect()} == {"": 1, "Z": 2, "a": 3, "b": 1, "~": 2, "é": 3, None: 1}


def test_full_sources_pass_their_share_on(spark):
    sources = spark.createDataFrame([("a", 10, 1), ("b", 100, 5), ("c", 1000, 1), ("d", 0, 3), ("e", 90, 0)], "source string, size long, weight int")
    got = {r["source"]: r["target"] for r in mixing.with_targets(sources).collect()}
    assert got == pytest.approx({"a": 30, "b": 300, "c": 870, "d": 0, "e": 0})


def test_mix_meets_its_targets_and_repeats_itself(spark):
    """One source holds most documents, one is too small for its target, sizes differ a hundredfold."""
    size = lambda k: 1 + k * k % 97 + (k % 50 == 0) * 3000
    docs = spark.createDataFrame(
        [(k, "big" if k % 10 else None if k % 20 else "small", "w " * size(k)) for k in range(8000)], "doc_id long, source string, text string").repartition(7)
    weights = spark.createDataFrame([("big", 2), ("small", 3), (None, 1)], "source string, weight int")
    got = mixing.document_copies(docs, weights).collect()
    assert len(got) == 8000 and {r["copies"] for r in got} <= {0, 1, 2, 3}
    taken, target, copies, expected = defaultdict(int), {}, defaultdict(int), defaultdict(float)
    for r in got:
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        copies[r["source"]] += r["copies"]
        expected[r["source"]] += r["target"] / r["source_size"]
    for source in target:
        assert abs(copies[source] - expected[source]) <= 1 + 1e-6
        assert taken[source] == pytest.approx(target[source], rel=0.03)
    again = mixing.document_copies(docs.repartition(3), weights)
    assert {(r["id"], r["copies"]) for r in again.collect()} == {(r["id"], r["copies"]) for r in got}
    other = mixing.document_copies(docs, weights, seed=1)
    assert {(r["id"], r["copies"]) for r in other.collect()} != {(r["id"], r["copies"]) for r in got}


def test_mixed_corpus_of_odd_and_repeated_rows(spark):
    """Rows are made up: repeated ones, null ids, sources and texts, and a column named like a result."""
    rows = [(1, "a", "x y", 5), (1, "a", "x y", 5), (2, "a", None, 6), (None, None, "z", 7), (3, "b", "", 8), (4, "unlisted", "q r s", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    weights = spark.createDataFrame([("a", 1), (None, 4), ("b", 1)], "source string, weight int")
    counted = {(r["id"], r["source"]): r for r in mixing.document_copies(docs, weights).collect()}
    assert counted[1, "a"]["rows"] == 2 and counted[None, None]["copies"] == 3 and counted[4, "unlisted"]["copies"] == 0
    mixed = mixing.mix(docs, weights)
    assert mixed.columns == docs.columns
    assert mixed.where("doc_id is null").count() == 3 and mixed.where("doc_id = 4").count() == 0
    assert mixed.where("doc_id = 1").count() == 2 * counted[1, "a"]["copies"]
    none = docs.limit(0)
    assert mixing.mix(none, mixing.repeating_weights(none)).count() == 0
