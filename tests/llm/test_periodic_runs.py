"""Periodic runs against a search that tries every period at every place."""

import hashlib
import random
from fractions import Fraction

from creditlens.llm.periodic_runs import collapse_runs, run_report


def brute_force(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        t = 0
        while t < len(words) - q:
            start = t
            while t < len(words) - q and words[t] == words[t + q]:
                t += 1
            if t + q - start >= max(6, 4 * q):
                found.setdefault((start, t + q), q)
            t += 1
    runs = sorted((start, end - start, q) for (start, end), q in found.items())
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return sorted(runs, key=lambda r: (r[0], r[2])), " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(5)
    for _ in range(400):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.choice([1, 5, 6, 7, 30, 120]))]
        for _ in range(3):
            start, q = rng.randrange(len(words)), rng.randint(1, 15)
            for i in range(start + q, min(len(words), start + rng.randint(1, 80))):
                words[i] = words[i - q]
        yield rng.choice([" ", "\n", " \t\r\x0b\x0c"]).join(words)


def test_runs_equal_brute_force(spark):
    texts = [None, "", " \n ", "é é " * 8, "  x" * 9, "x " * 20_000, ("a b c " * 3_000 + "d ") * 4, *made_up_texts()]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    df = df.union(df.where("doc_id < 20")).repartition(3)
    got = collapse_runs(df).collect()
    assert len(got) == len(texts) + 20
    small = {i: brute_force([w.decode() for w in (t or "").encode().split()]) for i, t in enumerate(texts) if len(t or "") < 20_000}
    for r in got:
        if r.doc_id in small:
            assert ([tuple(x) for x in r.runs], r.text) == small[r.doc_id]
    large = {r.doc_id: ([tuple(x) for x in r.runs], r.text) for r in got if r.doc_id in (5, 6)}
    assert large[5] == ([(0, 20_000, 1)], "x")
    assert large[6] == ([(0, 9_000, 3), (0, 36_004, 9_001), *[(9_001 * i, 9_000, 3) for i in range(1, 4)]], "a b c d")


def test_report_names_the_run_with_most_periods(spark):
    rows = [(1, "a b c d " * 5 + "x x x x x x x"), (2, "a a a a a a b b b b b b"), (None, None), (4, "one two three")]
    got = {r.doc_id: r for r in run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for doc, text in rows:
        runs, left = brute_force((text or "").split())
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        r = got[doc]
        assert (r.n_runs, (r.start, r.length, r.period)) == (len(runs), best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == digest("".join("%d,%d,%d\n" % run for run in runs)) and r.collapsed_sha256 == digest(left)


def test_no_documents(spark):
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
