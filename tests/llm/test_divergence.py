"""Quality rules: counts against plain Python, distances against numpy, verdicts on made-up languages."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.llm.divergence import js_distance, judge_documents

FIELDS = "doc_id long, lang string, text string"


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    base = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    return (*base, len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_measures_equal_plain_python(spark):
    rng = np.random.default_rng(8)
    texts = [None, "", " \t\n", "a b c d e", "a b c d e a b c d e", "\x0b one\x0ctwo \n\nx\nx\n x\n", "x " * 30_000, "é 漢字 😀 #*$%&|<> @= 12 AB;" * 4]
    texts += [" ".join(rng.choice(list("abcd"), n)) for n in rng.integers(1, 90, 60)]
    texts += ["\n".join(rng.choice(["one line", "another line", " ", "third"], n)) for n in range(1, 20)]
    df = spark.createDataFrame([(i, ["en", None][i % 2], t) for i, t in enumerate(texts)], FIELDS)
    got = judge_documents(spark, df.union(df.where("doc_id = 3"))).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(texts[r.doc_id]), texts[r.doc_id]
        assert not (r.base_failed and r.kept)


def test_distance_equals_its_definition(spark):
    rng = np.random.default_rng(9)
    p, q = rng.dirichlet(np.ones(6), 20), rng.dirichlet(np.ones(6), 20)
    p[0], q[0], p[1] = [1, 0, 0, 0, 0, 0], [0, 0, 0, 0, 0, 1], q[1]
    p[2, 0] = 0
    rows = spark.createDataFrame([(i, a.tolist(), b.tolist()) for i, (a, b) in enumerate(zip(p, q, strict=True))], "i int, p array<double>, q array<double>")
    for r in rows.select("i", js_distance(F.col("p"), F.col("q")).alias("d")).collect():
        a, b = p[r.i], q[r.i]
        with np.errstate(divide="ignore", invalid="ignore"):
            want = sum(np.nansum(x * np.log2(x / ((a + b) / 2))) for x in (a, b)) / 2
        assert r.d == pytest.approx(np.sqrt(max(want, 0)), abs=1e-7)


def test_texts_unlike_their_language_are_dropped(spark):
    rng = np.random.default_rng(10)
    long = {"xx": [f"wo{chr(97 + i)}rdy" for i in range(26)], "yy": [f"щит{chr(1072 + i)}ов" for i in range(26)]}
    short = {"xx": ["the", "of", "and", "to"], "yy": ["и", "в", "не", "на"]}

    def text(lang, n=200):
        return " ".join(rng.choice(short[lang]) if rng.random() < 0.4 else "".join(rng.choice(long[lang], 2)) for _ in range(n))

    rows = [(i, lang, text(lang)) for i, lang in enumerate(["xx"] * 60 + ["yy"] * 40)]
    rows += [(100, "xx", text("yy")), (101, "xx", text("xx").upper()), (102, "xx", text("xx").replace(" ", "$$$ ")), (103, "yy", text("xx"))]
    # Too short to judge, and a language with too few documents.
    rows += [(104, "xx", text("yy", 30)), (105, "zz", text("yy"))]
    got = {r.doc_id: r for r in judge_documents(spark, spark.createDataFrame(rows, FIELDS)).collect()}
    assert {i for i, r in got.items() if not r.kept} == {100, 101, 102, 103}
    assert got[104].word_distance is None and got[105].character_distance is None


def test_no_documents(spark):
    assert judge_documents(spark, spark.createDataFrame([], FIELDS)).count() == 0
