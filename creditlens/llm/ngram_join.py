"""Exact Jaccard join of documents on word n-grams, as a blocked sparse matrix product.

The rows of the incidence matrix are documents, its columns n-grams.  Documents with equal
n-gram sets count as one row.  The work narrows in four steps, none of which loses a link:

1. Blocks of columns are gathered, and n-grams that only one row has are dropped.
2. A row can only reach the threshold if it shares that part of its n-grams; others go.
3. Two linked rows have one of their rarest n-grams in common, so joining rows over those
   gives groups that no link leaves.
4. Each group's rows are dealt into tiles by size.  A task multiplies two tiles, adds up the
   overlaps and drops pairs below the bound that their sizes set.  It returns edges that
   connect what is linked, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.bpe import text_steps
from creditlens.llm.embeddings import smallest_reachable
from creditlens.llm.storage import connected_components, stored
from creditlens.llm.words import STEP, mix, word_hashes, word_starts

WORDS = 5
PERCENT = 75
# N-grams in one block of columns, and in one tile of rows.
BLOCK_NGRAMS = 3_000_000
TILE_NGRAMS = 400_000
# Columns with more pairs than this in a tile product go through a dense product.
DENSE_PAIRS = 2_000

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def ngram_sets(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 64-bit hashes of each text's distinct n-grams, one text after another, and their counts.

    Words are runs without ASCII white space, A to Z in lower case.  A text with fewer words
    than ``words`` has its whole sequence as its only n-gram; one without words has none.
    """
    data = [t.encode("utf-8", "replace") + b" " for t in texts]
    ends = np.cumsum([len(d) for d in data])
    joined = _LOWER[np.frombuffer(b"".join(data), np.uint8)]
    letters = ~_SPACE[joined]
    starts = word_starts(letters)
    each = word_hashes(joined, letters, starts)[0]
    count = np.bincount(np.searchsorted(ends, starts, side="right"), minlength=len(texts))
    grams = np.zeros(len(each), np.uint64)
    for k in range(min(words, len(each))):
        grams[: len(each) - k] = grams[: len(each) - k] * STEP + each[k:]
    grams = mix(grams)
    sets = []
    for n, a in zip(count.tolist(), (np.cumsum(count) - count).tolist(), strict=True):
        if n >= words:
            sets.append(np.unique(grams[a : a + n - words + 1]))
        else:
            whole = (each[a : a + n] * np.multiply.accumulate(np.full(n, STEP))).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(whole + np.uint64(n))[: min(n, 1)])
    return np.concatenate(sets), np.array([len(s) for s in sets])


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums, modulo 2**64, of consecutive runs of ``values``; runs may be empty."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def signatures(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits per set that do not depend on the order, as two integers."""
    return _sums(grams, counts).view(np.int64), _sums(mix(grams + STEP), counts).view(np.int64)


def set_sizes(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Rows ``(doc_id, n, sig, sig2)``: the size and signature of each document's n-gram set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_steps(batch.column(1), 500_000):
                grams, counts = ngram_sets(texts, words)
                sig, sig2 = signatures(grams, counts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), *map(pa.array, (counts, sig, sig2))], names=["doc_id", "n", "sig", "sig2"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n long, sig long, sig2 long")


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values))


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def sharing_rows(docs: DataFrame, blocks: int, percent: int = PERCENT, words: int = WORDS) -> DataFrame:
    """N-gram sets that share at least ``percent`` of their n-grams with other sets.

    Rows ``(set_id, n, grams, held)``: ``set_id`` is the first half of the set's signature,
    so it needs no ids of documents, ``n`` is the size of the whole set, ``grams`` are the
    shared n-grams and ``held`` says how many sets hold each.  N-grams first meet by block of
    columns, then go back to their sets; both ways they travel as long lists, so the number
    of rows does not grow with the documents in a block.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A set that many documents have leaves each task once.
        sent: set[tuple[int, int]] = set()
        for batch in batches:
            for _, texts in text_steps(batch.column(0), 2_000_000):
                grams, counts = ngram_sets(texts, words)
                sig, sig2 = signatures(grams, counts)
                new = np.zeros(len(counts), bool)
                for at, both in enumerate(zip(sig.tolist(), sig2.tolist(), strict=True)):
                    if counts[at] and both not in sent:
                        sent.add(both)
                        new[at] = True
                grams, counts, sig = grams[np.repeat(new, counts)], counts[new], sig[new]
                if not len(grams):
                    continue
                block = ((grams >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
                run = block * np.uint64(len(sig)) + np.repeat(np.arange(len(sig), dtype=np.uint64), counts)
                order = np.argsort(run, kind="stable")
                runs, sizes = np.unique(run[order], return_counts=True)
                row = (runs % np.uint64(len(sig))).astype(np.int64)
                of, docs_in = np.unique(runs // np.uint64(len(sig)), return_counts=True)
                grams_in = np.add.reduceat(sizes, np.cumsum(docs_in) - docs_in)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(of.astype(np.int32)), *(_lists(c[row], docs_in) for c in (sig, counts.astype(np.int32))), _lists(sizes.astype(np.int32), docs_in), _lists(grams[order].view(np.int64), grams_in)],
                    names=["block", "set_id", "n", "size", "grams"],
                )

    def merge(group: pa.Table) -> pa.Table:
        doc, n, size, grams = (_flat(group, c) for c in ("set_id", "n", "size", "grams"))
        order = np.lexsort((n, doc))
        first = np.ones(len(doc), bool)
        first[1:] = (np.diff(doc[order]) != 0) | (np.diff(n[order]) != 0)
        kept = np.zeros(len(doc), bool)
        kept[order[first]] = True
        of = np.repeat(np.arange(len(doc)), size)
        some = kept[of]
        of, grams = of[some], grams[some]
        order = np.argsort(grams, kind="stable")
        _, held = np.unique(grams[order], return_counts=True)
        held = np.repeat(held, held)
        order, held = order[held > 1], held[held > 1]
        home = mix(doc.view(np.uint64)) % np.uint64(blocks)
        back = np.lexsort((of[order], home[of[order]]))
        order, held = order[back], held[back]
        first = np.flatnonzero(np.diff(of[order], prepend=-1))
        row, counts = of[order[first]], np.diff(first, append=len(order))
        homes, docs_in = np.unique(home[row], return_counts=True)
        grams_in = np.unique(home[of[order]], return_counts=True)[1]
        return pa.table({
            "home": homes.astype(np.int32), **{c: _lists(x.astype(t), docs_in) for c, x, t in (("set_id", doc[row], np.int64), ("n", n[row], np.int32), ("size", counts, np.int32))},
            "grams": _lists(grams[order], grams_in), "held": _lists(held.astype(np.int32), grams_in),
        })

    def assemble(group: pa.Table) -> pa.Table:
        doc, n, size, grams, held = (_flat(group, c) for c in ("set_id", "n", "size", "grams", "held"))
        order = np.lexsort((n, doc))
        first = np.ones(len(doc), bool)
        first[1:] = (np.diff(doc[order]) != 0) | (np.diff(n[order]) != 0)
        row = np.empty(len(doc), np.int64)
        row[order] = np.cumsum(first) - 1
        doc, n = doc[order[first]], n[order[first]].astype(np.int64)
        of = np.repeat(row, size)
        total = np.bincount(of, minlength=len(doc))
        kept = 100 * total >= percent * n
        order = np.argsort(of, kind="stable")
        order = order[kept[of[order]]]
        return pa.table({"set_id": doc[kept], "n": n[kept], "grams": _lists(grams[order], total[kept]), "held": _lists(held[order], total[kept])})

    parts = docs.select(F.col("text").cast("string")).mapInArrow(
        split, "block int, set_id array<long>, n array<int>, size array<int>, grams array<long>"
    )
    lists = parts.groupBy("block").applyInArrow(merge, "home int, set_id array<long>, n array<int>, size array<int>, grams array<long>, held array<int>")
    return lists.groupBy("home").applyInArrow(assemble, "set_id long, n long, grams array<long>, held array<int>")


def overlaps(a: np.ndarray, a_row: np.ndarray, rows_a: int, b: np.ndarray, b_row: np.ndarray, rows_b: int) -> np.ndarray:
    """The product of two incidence tiles: how many n-grams each pair of rows has in common.

    A tile is a list of n-grams with the row of each.  Columns that few rows hold add to
    single pairs; those that many rows hold go through a dense product, some at a time.
    """
    out = np.zeros(rows_a * rows_b, np.float32)
    order_a, order_b = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
    a, a_row, b, b_row = a[order_a], a_row[order_a], b[order_b], b_row[order_b]
    columns, start_a, count_a = np.unique(a, return_index=True, return_counts=True)
    start_b = np.searchsorted(b, columns)
    count_b = np.searchsorted(b, columns, side="right") - start_b
    pairs = count_a * count_b
    within = lambda counts: np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    few = np.flatnonzero((pairs > 0) & (pairs <= DENSE_PAIRS))
    for some in np.array_split(few, 1 + int(pairs[few].sum()) // 4_000_000):
        k, inner = np.repeat(some, pairs[some]), within(pairs[some])
        cell = a_row[start_a[k] + inner // count_b[k]] * rows_b + b_row[start_b[k] + inner % count_b[k]]
        out += np.bincount(cell, minlength=len(out))
    out = out.reshape(rows_a, rows_b)
    many = np.flatnonzero(pairs > DENSE_PAIRS)
    for at in range(0, len(many), 1024):
        some = many[at : at + 1024]
        sides = []
        for row, start, count, rows in ((a_row, start_a, count_a, rows_a), (b_row, start_b, count_b, rows_b)):
            side = np.zeros((rows, len(some)), np.float32)
            side[row[np.repeat(start[some], count[some]) + within(count[some])], np.repeat(np.arange(len(some)), count[some])] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    return out


def tile_links(ngrams: DataFrame, members: DataFrame, percent: int, tile: int) -> DataFrame:
    """Edges ``(a, b)`` that connect the linked rows of each group.

    ``ngrams`` holds ``set_id``, ``n`` and ``grams``; ``members`` each row's group, as
    ``set_id`` and ``component_id``.  Tiles are planned on the sizes alone, so the n-grams
    move only once rows have their places.
    Groups below a tile's size share a task with others.  A larger group is dealt out by
    size class: linked rows differ in size by less than one class, so a class only meets
    itself and the next.
    """
    ratio = -math.log(percent / 100)
    rows = ngrams.select("set_id", "n", F.size("grams").alias("size")).join(members, "set_id")
    rows = rows.withColumn("grade", F.floor(F.log(F.col("n").cast("double")) / ratio + 1e-9).cast("int"))
    groups = rows.groupBy("component_id").agg(F.sum("size").alias("total"))
    small = groups.where(F.col("total") <= tile)
    bins = math.ceil((small.agg(F.sum("total")).first()[0] or 0) / tile) or 1
    graded = rows.groupBy("component_id", "grade").agg(F.ceil(F.sum("size") / tile).cast("int").alias("tiles"))
    after = graded.select("component_id", (F.col("grade") - 1).alias("grade"), F.col("tiles").alias("above"))
    before = graded.select("component_id", (F.col("grade") + 1).alias("grade"), F.col("tiles").alias("below"))
    plan = graded.join(after, ["component_id", "grade"], "left").join(before, ["component_id", "grade"], "left").na.fill(0, ["above", "below"])

    alone = rows.join(small, "component_id").select(
        F.lit(None).cast("long").alias("g"), F.pmod(F.xxhash64("component_id"), F.lit(bins)).alias("k1"), F.lit(0).alias("t1"),
        F.lit(0).cast("long").alias("k2"), F.lit(0).alias("t2"), F.lit(True).alias("left"), F.lit(True).alias("right"), "set_id",
    )
    own = F.pmod(F.xxhash64("set_id"), F.col("tiles")).cast("int")
    large = rows.join(groups.where(F.col("total") > tile), "component_id").join(plan, ["component_id", "grade"]).withColumn("own", own)
    upto = lambda c: F.sequence(F.lit(0), F.col(c) - 1)
    place = lambda k1, t1, k2, t2, left, right: F.struct(
        k1.cast("long").alias("k1"), t1.cast("int").alias("t1"), k2.cast("long").alias("k2"), t2.cast("int").alias("t2"), left.alias("left"), right.alias("right"))
    grade, yes, no = F.col("grade"), F.lit(True), F.lit(False)
    same = F.transform(upto("tiles"), lambda t: place(grade, F.least(t, F.col("own")), grade, F.greatest(t, F.col("own")), F.col("own") <= t, F.col("own") >= t))
    none = F.array().cast("array<struct<k1:bigint,t1:int,k2:bigint,t2:int,left:boolean,right:boolean>>")
    up = F.when(F.col("above") > 0, F.transform(upto("above"), lambda t: place(grade, F.col("own"), grade + 1, t, yes, no))).otherwise(none)
    down = F.when(F.col("below") > 0, F.transform(upto("below"), lambda t: place(grade - 1, t, grade, F.col("own"), no, yes))).otherwise(none)
    split = large.withColumn("p", F.explode(F.concat(same, up, down))).select(F.col("component_id").alias("g"), "p.*", "set_id")

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("set_id")
        doc, n, left, right = (group.column(c).to_numpy() for c in ("set_id", "n", "left", "right"))
        lengths = group.column("grams").combine_chunks().value_lengths().to_numpy()
        grams, of = _flat(group, "grams"), np.repeat(np.arange(len(doc)), lengths)
        a, b = np.flatnonzero(left), np.flatnonzero(right)
        low = np.arange(len(doc))
        if len(a) and len(b):
            row_a, row_b = np.cumsum(left) - 1, np.cumsum(right) - 1
            in_a, in_b = left[of], right[of]
            # Fewer rows at a time keep the table of overlaps small.
            for at in range(0, len(a), 1024):
                some = in_a & (row_a[of] >= at) & (row_a[of] < at + 1024)
                part = a[at : at + 1024]
                common = overlaps(grams[some], row_a[of[some]] - at, len(part), grams[in_b], row_b[of[in_b]], len(b))
                i, j = np.nonzero(common)
                linked = common[i, j].astype(np.int64) * (100 + percent) >= percent * (n[part[i]] + n[b[j]])
                i, j = part[i[linked]], b[j[linked]]
                low = np.minimum(low, smallest_reachable(len(doc), np.concatenate([i, low]), np.concatenate([j, np.arange(len(doc))])))
        some = np.flatnonzero(low != np.arange(len(doc)))
        return pa.table({"a": doc[some], "b": doc[low[some]]})

    placed = alone.unionByName(split).join(ngrams.select("set_id", "n", "grams"), "set_id")
    return placed.groupBy("g", "k1", "t1", "k2", "t2").applyInArrow(run, "a long, b long")


def jaccard_components(spark, docs: DataFrame, percent: int = PERCENT, words: int = WORDS, block: int = BLOCK_NGRAMS, tile: int = TILE_NGRAMS) -> DataFrame:
    """Connect documents whose n-gram sets have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` holds ``doc_id`` and ``text``.  Rows ``(doc_id, n_shingles, component_id)``, one
    per row of ``docs``: the size of its set and the smallest id reachable by links, its own
    if it has none.  Ids may repeat or be null: rows are linked by their texts alone, and
    ``component_id`` is null only if no linked row has an id.  A null text, or one without
    words, has an empty set and links with nothing.
    """
    sets = stored(spark, set_sizes(docs, words), "ngram_sets")
    blocks = math.ceil((sets.agg(F.sum("n")).first()[0] or 0) / block) or 1
    rows = stored(spark, sharing_rows(docs, blocks, percent, words), "sharing_rows")

    # Every link of a row covers this many of its n-grams at least, all of them shared.
    least = F.ceil(F.col("n") * percent / 100)
    # Of the rarest n - least + 1 n-grams of a row, every linked row has one.  Unshared ones come first.
    rest = F.size("grams") - least + 1
    rare = F.slice(F.array_sort(F.arrays_zip("held", "grams")), F.lit(1), rest.cast("int"))
    postings = stored(spark, rows.select("set_id", F.explode(rare["grams"]).alias("gram")), "rare_ngrams")
    centres = postings.groupBy("gram").agg(F.min("set_id").alias("b"), F.count("*").alias("many")).where("many > 1")
    groups = connected_components(spark, postings.join(centres, "gram").select(F.col("set_id").alias("a"), "b"))

    members = groups.withColumnRenamed("id", "set_id")
    links = connected_components(spark, stored(spark, tile_links(rows, members, percent, tile), "ngram_links"))

    equal = sets.where("n > 0").groupBy("sig", "sig2", "n").agg(F.min("doc_id").alias("rep")).join(links.withColumnRenamed("id", "sig"), "sig", "left")
    equal = stored(spark, equal, "equal_sets")
    lowest = equal.where("component_id is not null").groupBy("component_id").agg(F.min("rep").alias("low"))
    equal = equal.join(lowest, "component_id", "left").select("sig", "sig2", "n", F.coalesce("low", "rep").alias("low"))
    return sets.join(equal, ["sig", "sig2", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("low")).otherwise(F.col("doc_id")).alias("component_id")
    )


def jaccard_table(spark, data_dir: str) -> DataFrame:
    """``jaccard_components`` over the documents of a data folder."""
    return jaccard_components(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
