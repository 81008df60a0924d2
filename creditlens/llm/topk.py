"""Exact top-k by inner product over a bit-sliced index.

A block of rows is kept as bitmaps: for every dimension, one bitmap per bit of the
quantised component.  A query adds those bitmaps up, weighted by its own components, with
full adders made of bitwise operations, which gives the bitmaps of all scores at once.
The best rows are then picked from the most significant bitmap downward.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from creditlens.llm.embeddings import finite

# Rows of one index block, and queries that one task answers over it.
BLOCK_ROWS, BLOCK_QUERIES = 1 << 14, 1 << 10


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Booleans along the last axis as 64-bit words, first row in the lowest bit."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    pad = -packed.shape[-1] % 8
    padded = np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, pad)])
    return np.ascontiguousarray(padded).view("<u8")


def unpack_bits(words: np.ndarray, n: int) -> np.ndarray:
    """The places of the set bits among the first ``n``."""
    return np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little", count=n))


class BitSlicedIndex:
    """Bitmaps of integer attributes ``rows`` (rows by dimensions)."""

    def __init__(self, rows: np.ndarray) -> None:
        self.n = len(rows)
        self.low = int(rows.min(initial=0))
        span = int(rows.max(initial=0)) - self.low
        self.bits = max(1, span.bit_length())
        shifted = (rows - self.low).T
        self.slices = np.stack([pack_bits((shifted >> b) & 1 == 1) for b in range(self.bits)], axis=1)
        self.inverse = ~self.slices
        self.all = pack_bits(np.ones(self.n, bool))

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps, least significant first, of each row's inner product plus a constant.

        A negative weight adds the complement of the slices, which differs from
        subtracting them by the same amount in every row.
        """
        columns: list[list[np.ndarray]] = [[] for _ in range(self.bits + 64)]
        for dimension in np.flatnonzero(query).tolist():
            weight = int(query[dimension])
            slices = (self.slices if weight > 0 else self.inverse)[dimension]
            weight = abs(weight)
            while weight:
                shift = (weight & -weight).bit_length() - 1
                weight &= weight - 1
                for b in range(self.bits):
                    columns[b + shift].append(slices[b])
        out = []
        for place, column in enumerate(columns):
            while len(column) > 2:
                a, b, c = column.pop(), column.pop(), column.pop()
                half = a ^ b
                columns[place + 1].append((a & b) | (half & c))
                column.insert(0, half ^ c)
            if len(column) == 2:
                a, b = column
                columns[place + 1].append(a & b)
                column[:] = [a ^ b]
            if column:
                out.append(column[0])
            elif any(columns[place + 1 :]):
                out.append(np.zeros_like(self.all))
            else:
                break
        return out

    def top(self, query: np.ndarray, k: int, without: np.ndarray) -> np.ndarray:
        """The ``k`` rows with the highest scores, ties to the earlier row, leaving out ``without``."""
        open_ = self.all.copy()
        for row in without.tolist():
            open_[row >> 6] &= ~np.uint64(1 << (row & 63))
        sure = np.zeros_like(open_)
        missing = k
        for bitmap in reversed(self.scores(query)):
            high = open_ & bitmap
            n = int(np.bitwise_count(high).sum())
            if n > missing:
                open_ = high
            else:
                sure |= high
                missing -= n
                open_ &= ~bitmap
                if not missing:
                    return unpack_bits(sure, self.n)
        # What is still open ties at the boundary.
        return np.concatenate([unpack_bits(sure, self.n), unpack_bits(open_, self.n)[:missing]])


def top_k(candidates: DataFrame, queries: DataFrame, k: int, key: str = "id", vector: str = "v", block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    Both tables hold ``key`` (long) and ``vector``, an array of integers; a query only meets
    vectors of its own length.  Rows without a key or with a null or empty vector take no part.
    Rows ``(query_id, rank, key, score)``: ranks start at 1, ties go to the smaller key, and
    a row with the query's own key is left out.  Scores must fit in 64 bits.  Blocks of
    queries meet blocks of rows in tasks of bounded size; each returns its own best ``k``.
    """
    row_blocks = max(1, math.ceil(candidates.count() / block_rows))
    query_blocks = max(1, math.ceil(queries.count() / block_queries))
    dealt = lambda df, n: F.pmod(F.xxhash64(key, vector), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sides = [
        df.where(F.col(key).isNotNull() & (F.size(vector) > 0)).select(F.col(key).alias("id"), F.size(vector).alias("d"), F.col(vector).cast("array<long>").alias("v"), dealt(df, own).alias(a), F.lit(asked).alias("asked"))
        .withColumn(b, every(other)).select("rows", "queries", "asked", "d", "id", "v")
        for df, own, a, other, b, asked in (
            (candidates, row_blocks, "rows", query_blocks, "queries", False),
            (queries, query_blocks, "queries", row_blocks, "rows", True),
        )
    ]

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        asked, ids = group.column("asked").to_numpy(), group.column("id").to_numpy()
        v = group.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        of, found, scores = [], [], []
        rows = v[~asked]
        if len(rows):
            index, row_ids = BitSlicedIndex(rows), ids[~asked]
            for query_id, query in zip(ids[asked].tolist(), v[asked], strict=True):
                own = np.arange(*np.searchsorted(row_ids, [query_id, query_id + 1]))
                best = index.top(query, k, own)
                of.append(np.full(len(best), query_id))
                found.append(row_ids[best])
                scores.append(rows[best] @ query)
        join = lambda x: np.concatenate(x) if x else np.empty(0, np.int64)
        return pa.table({"query_id": join(of), "id": join(found), "score": join(scores)})

    best = sides[0].unionByName(sides[1]).groupBy("rows", "queries", "d").applyInArrow(run, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_vectors(spark, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` best-matching embeddings of each whose id is divisible by ``every``.

    Components count as ``floor(256 * x)``.  Vectors that are null or empty, or hold a null
    or non-finite component, take no part.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(finite(F.col("embedding")) & (F.size("embedding") > 0))
    whole = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * 256))
    vectors = vectors.select("vec_id", whole.alias("v"))
    return top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k, "vec_id")
