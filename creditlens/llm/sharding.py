"""Sharding by weighted rendezvous hashing of stable record keys.

Every shard draws a number from the hash of the record's key and the shard's own name, and
the record goes to the shard with the best draw.  A new shard changes no other draw, so it
only takes records into itself, and a removed one only gives its records away.  All of it
is one expression on the key; only places within shards need a shuffle, of a few numbers
per record.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Records in one bucket of a shard, the unit that one task numbers.
BUCKET_ROWS = 200_000


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of each key.

    A shard's share of the records is its weight's share of all weights; a shard of weight
    0 gets none.  Equal keys, null included, share a shard.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be above 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            mixed = F.xxhash64(F.coalesce(key.cast("string"), F.lit("\0null")), F.lit(shard))
            uniform = (F.shiftrightunsigned(mixed, 11).cast("double") + 0.5) / float(2**53)
            draws.append(F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_max(F.array(*draws))["shard"]


def assign_shards(df: DataFrame, key: str, weights: list[float], shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add each record's shard and its place there, gapless from 0 in every shard.

    Places follow a hash of the key within buckets that grow in number with the table, so
    no task numbers a whole shard.  Repeated keys get places of their own.  The new columns
    replace columns of the same names.
    """
    df = df.drop(shard, slot)
    total = df.count()
    buckets = max(1, math.ceil(total / (BUCKET_ROWS * len(weights))))
    rest = [F.col(f"`{c}`") for c, kind in df.dtypes if c != key and not kind.startswith("map")]
    # Copies of one key are spread by their other columns, or else by their place in the scan.
    spread = F.pmod(F.xxhash64(F.col(key), *rest), F.lit(buckets)).cast("int")
    placed = df.withColumn(shard, rendezvous_shard(F.col(key), weights)).withColumn("__bucket", spread)
    counts = placed.groupBy(shard, "__bucket").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(shard).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    within = Window.partitionBy(shard, "__bucket").orderBy(F.col(key), *rest)
    return (
        placed.withColumn("__row", F.row_number().over(within))
        .join(starts, [shard, "__bucket"])
        .withColumn(slot, (F.col("__start") + F.col("__row") - 1).cast("long"))
        .select(*df.columns, shard, slot)
    )


def shard_documents(spark, data_dir: str, shards: int = 40) -> DataFrame:
    """Place every document by its id in equal shards, with its shard if one more were added.

    Rows ``(doc_id, size, text_crc32, law, shard, slot, grown_shard)``; ``size`` is the
    text's UTF-8 bytes plus 16, a null text having none.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = assign_shards(docs, "doc_id", [1.0] * shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )
