"""The manifest against trees built node by node."""

import hashlib

import pytest

from creditlens.llm.merkle import verify_documents

FIELDS = "doc_id long, source string, lang string, n_chars int, text string, found_text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root of a list of digests, and the siblings of each on every level."""
    place, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, at in enumerate(place):
            first = at - at % 16
            paths[i].append((nodes[first:at], nodes[at + 1 : first + 16]))
            place[i] = at // 16
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for g in names:
        groups[g].sort(key=lambda r: (r[0] is not None, r[0], leaf(*r[:5])))
        trees[g] = tree([leaf(*r[:5]) for r in groups[g]])
    root, beyond = tree([trees[g][0] for g in names])
    for g, above in zip(names, beyond, strict=True):
        for row, path in zip(groups[g], trees[g][1], strict=True):
            now = leaf(*row[:4], row[5])
            for left, right in path + above:
                now = sha(*left, now, *right)
            proof = sha(*[d for left, right in path + above for d in left + right])
            yield row[0], leaf(*row[:5]), trees[g][0], root, proof, now, now == root


@pytest.mark.parametrize("sizes", [[1], [16, 17, 1, 2], [700, 256, 257, 3], [1] * 300])
def test_manifest_equals_trees_built_by_hand(spark, sizes):
    rows = []
    for g, size in enumerate(sizes):
        source = None if g == 1 else ["é", "z", "Z", ""][g] if g < 4 else f"s{g}"
        for _ in range(size):
            i = len(rows) * 7919 % 10_007
            text = [None, "", "Some Text é"][i % 3]
            rows.append((i, source, "en" if i % 2 else None, i, text, text and text.lower() if i % 5 == 0 else text))
    df = spark.createDataFrame(rows, FIELDS).repartition(5)
    assert sorted(map(tuple, verify_documents(spark, df).collect())) == sorted(expected(rows))


def test_repeated_and_missing_ids_and_other_columns(spark):
    rows = [(None, "a", "en", 1, "x", "x"), (None, "a", "en", 1, "x", "x"), (3, "a", None, None, "y", "Y"), (3, "a", None, None, "x", "x"), (2, None, "en", 1, None, None)]
    df = spark.createDataFrame([(*r, "other") for r in rows], FIELDS + ", root string")
    assert sorted(map(str, map(tuple, verify_documents(spark, df).collect()))) == sorted(map(str, expected(rows)))


def test_no_documents(spark):
    assert verify_documents(spark, spark.createDataFrame([], FIELDS)).count() == 0
