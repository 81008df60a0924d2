"""Near-duplicate vectors by cosine, from int8 tile products with error bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.storage import connected_components, stored

# Vectors of one tile.  A task holds two tiles and their product.
TILE = 2048
# Allowance for rounding in the double-precision bounds themselves.
ROUNDING = 1e-9


def finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are, as finite numbers."""
    inside = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & inside, F.lit(False))


def quantise(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, their scales, the lengths of what the codes stand for and of the errors."""
    scale = np.abs(units).max(axis=1) / 127
    codes = np.rint(units / scale[:, None]).astype(np.int8)
    meant = codes * scale[:, None]
    return codes, scale, np.linalg.norm(meant, axis=1), np.linalg.norm(units - meant, axis=1)


def linked_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows ``i`` of ``a`` and ``j`` of ``b`` whose cosine is at least ``least``.

    The product of the int8 codes misses the true cosine by at most a bound that follows
    from the lengths of both quantisation errors.  Pairs whose bounds lie on one side of
    the threshold are decided; only the others are computed in double precision.
    """
    a = a / np.linalg.norm(a, axis=1, keepdims=True)
    b = b / np.linalg.norm(b, axis=1, keepdims=True)
    codes_a, scale_a, length_a, error_a = quantise(a)
    codes_b, scale_b, length_b, error_b = quantise(b)
    # Products of int8 codes summed over under 1,000 dimensions are exact in 32-bit floats.
    kind = np.float32 if a.shape[1] < 1000 else np.float64
    dots = (codes_a.astype(kind) @ codes_b.T.astype(kind)).astype(np.float64)
    dots *= scale_a[:, None]
    dots *= scale_b
    bound = np.outer(error_a, length_b + error_b)
    bound += np.outer(length_a, error_b)
    bound += ROUNDING
    linked = dots - bound >= least
    i, j = np.nonzero((dots + bound >= least) & ~linked)
    for at in range(0, len(i), 1 << 18):
        k = slice(at, at + (1 << 18))
        linked[i[k], j[k]] = np.einsum("ij,ij->i", a[i[k]], b[j[k]]) >= least
    return np.nonzero(linked)


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node reachable over the edges ``(i, j)``."""
    low = np.arange(n)
    while len(i):
        before = low.copy()
        np.minimum.at(low, i, low[j])
        np.minimum.at(low, j, low[i])
        low = low[low]
        if (low == before).all():
            break
    return low


def near_duplicates(spark, vectors: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label", tile: int = TILE) -> DataFrame:
    """Link vectors of one label with a cosine of at least ``least``.

    Rows ``(key, n_links, component_id, kept)``, one per row of ``vectors``: the number of
    others linked directly, the smallest key reachable by links, and whether that is the
    row's own.  Vectors that are null, zero, or hold a null or non-finite component, and
    those without a label or key, link with nothing; neither do vectors of different lengths.
    Rows that share a key are one node of a component, but each counts its own vector's links.

    Equal vectors are first joined into one with a weight.  Each label's vectors are then
    dealt into tiles, and every pair of tiles is multiplied by a task of its own, which
    returns link counts and connecting edges, never the pairs.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), F.col(label).alias("label"))
    usable = finite(F.col("v")) & F.exists("v", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    rows = rows.withColumn("class", F.when(usable, F.sha2(F.concat_ws(",", F.col("v").cast("array<string>")), 256)))
    classes = stored(
        spark,
        rows.where("class is not null").groupBy("label", "class", F.size("v").alias("d"))
        .agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("v").alias("v")),
        "vector_classes",
    )
    sizes = classes.groupBy("label", "d").agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    dealt = classes.join(sizes, ["label", "d"]).withColumn("own", F.pmod(F.xxhash64("class"), F.col("tiles")).cast("int"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "label", "d", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "own", "rep", F.xxhash64("class").alias("code"), "copies", "v"
    )

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("rep")
        own, rep, copies = (group.column(c).to_numpy() for c in ("own", "rep", "copies"))
        v = group.column("v").combine_chunks().flatten().to_numpy().reshape(len(rep), -1)
        left, right = group.column("left")[0].as_py(), group.column("right")[0].as_py()
        a, b = np.flatnonzero(own == left), np.flatnonzero(own == right)
        links = np.zeros(len(rep), np.int64)
        low = np.arange(len(rep))
        if len(a) and len(b):
            i, j = linked_pairs(v[a], v[b], least)
            i, j = a[i], b[j]
            i, j = i[i != j], j[i != j]
            np.add.at(links, i, copies[j])
            if left != right:
                np.add.at(links, j, copies[i])
            low = smallest_reachable(len(rep), i, j)
        some = np.flatnonzero(links)
        return pa.table({"rep": rep[some], "code": group.column("code").take(some), "links": links[some], "low": rep[low[some]]})

    found = stored(spark, pairs.groupBy("label", "d", "left", "right").applyInArrow(run, "rep long, code long, links long, low long"), "vector_links")
    components = connected_components(spark, found.select(F.col("rep").alias("a"), F.col("low").alias("b")))
    reps = (
        classes.select("label", "class", "rep", F.xxhash64("class").alias("code"), "copies")
        .join(found.groupBy("rep", "code").agg(F.sum("links").alias("links")), ["rep", "code"], "left")
        .join(components.withColumnRenamed("id", "rep"), "rep", "left")
    )
    return rows.select("id", "label", "class").join(reps, ["label", "class"], "left").select(
        F.col("id").alias(key),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        F.coalesce("component_id", "rep", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "rep", "id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_table(spark, data_dir: str) -> DataFrame:
    """``near_duplicates`` over the embeddings of a data folder."""
    return near_duplicates(spark, spark.read.parquet(f"{data_dir}/embeddings.parquet"))
