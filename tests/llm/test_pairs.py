"""Joins, vector searches, archives and the pipeline against brute force on small made-up rows."""

import gzip
import re
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from creditlens.llm import embeddings, ngram_join, topk, warc
from creditlens.llm.storage import connected_components
from creditlens.session import run_dir


def components(nodes, pairs):
    """The smallest node reachable from each."""
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_connected_components(spark):
    rng = np.random.default_rng(0)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 120, (90, 2))] + [(200 + i, 201 + i) for i in range(40)]
    rows = spark.createDataFrame([*pairs, (None, 3), (7, 7)], "a long, b long")
    want = components({n for p in pairs if p[0] != p[1] for n in p}, pairs)
    assert {r.id: r.component_id for r in connected_components(spark, rows).collect()} == want


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    vectors = [(i, (centres[i % 12] + rng.normal(size=16) * 0.2).tolist(), i % 3) for i in range(300)]
    vectors += [(300 + i, vectors[5][1], 2) for i in range(20)]
    odd = [(400, None, 1), (401, [0.0] * 16, 1), (402, [None] * 16, 1), (403, [float("nan")] * 16, 1), (404, vectors[0][1], None), (405, [], 1), (406, [1.0], 1)]
    df = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<double>, label int")
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in vectors}
    pairs = [(a[0], b[0]) for a, b in combinations(vectors, 2) if a[2] == b[2] and units[a[0]] @ units[b[0]] >= 0.93]
    want = components([v[0] for v in [*vectors, *odd]], pairs)
    for tile in (2048, 16):
        got = embeddings.near_duplicates(spark, df, tile=tile).collect()
        assert {r.vec_id: r.component_id for r in got} == want
        assert {r.vec_id: r.n_links for r in got} == {i: sum(i in p for p in pairs) for i in want}
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert embeddings.near_duplicates(spark, df.limit(0)).count() == 0
    # Two vectors share the id 1, and two rows have none.
    odd = [(None, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (1, [0.0, 1.0], 1), (2, [1.0, 0.01], 1)]
    got = embeddings.near_duplicates(spark, spark.createDataFrame(odd, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 0, None, True), (None, 0, None, True), (1, 1, 1, True), (1, 0, 1, True), (2, 1, 1, False)], key=str)


def test_bounds_hold_near_the_threshold():
    rng = np.random.default_rng(2)
    a = rng.normal(size=(60, 8))
    b = a + rng.normal(size=a.shape) * 0.3
    cosine = (a / np.linalg.norm(a, axis=1, keepdims=True)) @ (b / np.linalg.norm(b, axis=1, keepdims=True)).T
    for least in np.quantile(cosine, [0.5, 0.9, 0.99]):
        i, j = embeddings.linked_pairs(a, b, least + 1e-12)
        assert set(zip(i.tolist(), j.tolist(), strict=True)) == set(zip(*map(np.ndarray.tolist, np.nonzero(cosine >= least + 1e-12)), strict=True))


@pytest.mark.parametrize("block", [1 << 14, 40])
def test_top_k_equals_brute_force(spark, block):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-6, 7, 5).tolist()) for i in range(200)] + [(500, [0] * 5)]
    df = spark.createDataFrame(rows, "id long, v array<long>")
    got = topk.top_k(df, df.where("id % 20 = 0"), 4, block_rows=block, block_queries=5).collect()
    want = []
    for q, v in rows:
        if q % 20 == 0:
            best = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q)[:4]
            want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert topk.top_k(df.limit(3), df.limit(3), 5).count() == 6
    assert topk.top_k(df.limit(0), df, 5).count() == 0
    odd = spark.createDataFrame([(None, [1, 2]), (1, None), (2, []), (3, [1, 2]), (4, [3, 4]), (5, [1, 2, 3]), (6, [1, 1, 1])], "id long, v array<long>")
    assert sorted(map(tuple, topk.top_k(odd, odd, 5).collect())) == [(3, 1, 4, 11), (4, 1, 3, 11), (5, 1, 6, 6), (6, 1, 5, 6)]


def ngrams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


@pytest.mark.parametrize("tile", [400_000, 150])
def test_jaccard_join_equals_brute_force(spark, tile):
    rng = np.random.default_rng(4)
    word = lambda: "w%d" % rng.integers(0, 5000)
    texts = [None, "", " \t", "Short one", "short ONE", "short  two", "É a b c d e", "é a b c d e"]
    for _ in range(12):
        base = [word() for _ in range(rng.integers(5, 120))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.integers(0, 4)):
                copy[rng.integers(0, len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [texts[20]] * 30 + ["one shared passage of many words " * 2 + " ".join(word() for _ in range(n)) for n in range(0, 30, 2)]
    sets = {i: ngrams(t) for i, t in enumerate(texts)}
    pairs = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = components(sets, pairs)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = ngram_join.jaccard_components(spark, docs, block=2000, tile=tile).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}


def test_jaccard_join_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.jaccard_components(spark, docs).count() == 0


def test_null_and_repeated_ids(spark):
    one, other = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    rows = [(None, one), (7, one + " end"), (7, other), (3, other + " end"), (5, "alone in the whole wide table"), (5, None), (None, "no id and no copy either here"), (9, one), (9, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in ngram_join.jaccard_components(spark, docs).collect()]
    want = [(None, 7), (7, 7), (7, 3), (3, 3), (5, 5), (5, 5), (None, None), (9, 7), (9, 7)]
    assert sorted(got, key=str) == sorted(want, key=str)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[1], rows[3], *rows[4:7]], key=str)


def test_near_copies_go_without_writing_the_texts(spark, monkeypatch):
    written = []
    stored = corpus_pipeline.stored
    monkeypatch.setattr(corpus_pipeline, "stored", lambda s, df, name: written.append(df.columns) or stored(s, df, name))
    # Made-up texts: one row three times, a copy of it with another id, and a text without words twice.
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(5, "a", text)] * 3 + [(7, "b", text), (8, None, "something else entirely, said once and never again"), (9, "c", " "), (9, "c", " ")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([rows[0], *rows[4:]], key=str)
    assert written and not any("text" in columns for columns in written)


def arc(version, records):
    fields = " ".join(warc.ARC_FIELDS[version])
    about = f"{version} 0 made-up\n{fields}\n"
    lines = [f"filedesc://t.arc 0.0.0.0 20240101000000 text/plain {len(about)}\n{about}"]
    more = " 200 - - 0 t.arc" if version == "2" else ""
    lines += [f"{url} 192.0.2.1 {date} text/html{more} {len(content)}\n{content}" for url, date, content in records]
    return lines


def test_unpacking_goes_on_after_damage():
    members = [gzip.compress(b"member %d " % i * 50) for i in range(300)]
    assert warc.unzipped(b"".join(members)) == b"".join(b"member %d " % i * 50 for i in range(300))
    assert warc.unzipped(b"plain") == b"plain" and warc.unzipped(b"") == b""
    # Deliberately corrupted: the second member's content is overwritten.
    members[1] = members[1][:10] + b"\xff" * 12 + members[1][22:]
    found = warc.unzipped(b"".join(members))
    assert found.startswith(b"member 0 " * 50) and found.endswith(b"".join(b"member %d " % i * 50 for i in range(2, 300)))
    assert warc.unzipped(members[0][:-12]).startswith(b"member 0")


def test_impossible_dates_are_set_to_their_least():
    assert warc.iso_date("20240231") == "2024-02-01T00:00:00Z" and warc.iso_date("20240229") == "2024-02-29T00:00:00Z"


def test_archives_convert(spark):
    long = "HTTP/1.1 200 OK\r\nX-Id: %d\r\n\r\n" + "WARC/1.0\r\n\r\nsame payload " * 10
    one = arc("1", [("http://a/", "20240203040506", long % 1), ("http://b/", "2023", long % 2), ("http://c/", "99999999", "HTTP/1.0 200 OK\n\ntiny")])
    two = arc("2", [("http://d/", "20220101000000", long % 3), ("dns:d", "20220101000000", "192.0.2.9"), ("http://e/", "20220101000000", "HTTP/1.0 200 OK\n\ntiny")])
    source, target = run_dir(spark, "arc"), run_dir(spark, "warc")
    for lines in (one, two):
        spark.createDataFrame([(x,) for x in lines], "r string").coalesce(1).write.mode("append").text(source)
    warc.convert(spark, source, target)
    rows = {r.url: r for r in warc.read_warc(spark, target).collect() if r.kind != "warcinfo"}
    assert len(rows) == 6 and all(r.intact for r in rows.values())
    assert rows["http://d/"].kind == "response" and bytes(rows["http://d/"].payload).startswith(b"WARC/1.0\r\n\r\nsame")
    for url in ("http://a/", "http://b/"):
        assert rows[url].kind == "revisit" and rows[url].refers_to == rows["http://d/"].record_id
        assert rows[url].payload_digest == rows["http://d/"].payload_digest and not rows[url].payload
    assert rows["http://c/"].kind == rows["http://e/"].kind == "response" and rows["dns:d"].kind == "resource"
    assert rows["http://a/"].date == "2024-02-03T04:05:06Z" and rows["http://b/"].date == "2023-01-01T00:00:00Z"


def test_pipeline_on_the_small_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        rows = corpus_pipeline.run(spark, folder).toPandas()
        assert 0.5 * len(ids) < rows.doc_id.nunique() <= len(ids) and set(rows.doc_id) <= ids
        assert rows.groupby("sequence_id").length.sum().max() <= 1024


def test_pipeline_removes_what_it_should(spark, data_dir):
    """A toxic text, a near copy and a secret, all made up, must not reach the packed output."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    words = [f"{a}{b}" for a in ("river", "stone", "cloud", "light", "maple") for b in ("bank", "wall", "song", "field", "path", "gate")]
    known = docs.join(labels, "doc_id").where("quality = 1 and lang = 'en' and length(text) between 1000 and 3000")
    clean, toxic = (known.where(f"toxic = {y}").orderBy("doc_id").first().text for y in (0, 1))
    secret = "AKIA" + "Q7ZK4M2X9P1LR8TV"
    planted = [(-1, clean), (-2, clean + " end"), (-3, toxic), (-4, f"settings of the {' '.join(words[5:25])} aws_access_key_id = {secret} {' '.join(words[2:20])}")]
    # Fewer labelled rows would leave the classifier unsure.
    many_labels = data_dir.replace("sf0.01", "sf0.1")
    columns = docs.columns
    rows = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in planted], "doc_id long, text string, lang string, source string, n_chars long")
    rows = rows.select(*[rows[c].cast(docs.schema[c].dataType) for c in columns])
    kept = rows.unionByName(docs)
    stages = dict(corpus_pipeline.STAGES)
    for name in ("toxicity", "near copies", "secrets"):
        kept = stages[name](spark, kept, many_labels)
        assert kept.columns == columns
    left = {r.doc_id: r.text for r in kept.where("doc_id < 0").collect()}
    assert set(left) == {-2, -4} and secret not in left[-4] and left[-2] == clean + " end"
    packed = stages["packing"](spark, kept, data_dir)
    assert {r.doc_id for r in packed.where("doc_id < 0").collect()} == {-2, -4}
