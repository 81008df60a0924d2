"""A manifest of digests over a table: one root for all records, and a proof for each.

Records form a tree for each group, and the groups' roots form a tree again.  An aligned
block of consecutive nodes is one row that keeps every level of its part of the tree as one
string of hexadecimal digests.  Digests have a fixed width, so a parent is the hash of a
substring, and a record's siblings are the substrings beside it.  The blocks' own roots are
the nodes of the next, much smaller table, until one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.storage import stored
from creditlens.operators.ranks import row_numbers
from creditlens.sources.tables import bounded_broadcast

# Nodes below one parent, levels within one block, and so the nodes of a block.
FANOUT = 16
BLOCK_LEVELS = 2
BLOCK = FANOUT**BLOCK_LEVELS
WIDTH = 64
# Groups whose proofs are sent to every task; each takes a few kilobytes.
BROADCAST_GROUPS = 5_000


def record_digest(*columns: str | Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a record.

    Every value follows its length in bytes and a null is ``-``, so no two different records share their input.
    """
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def parents(level: Column) -> Column:
    """The next level's string: the digest of every run of siblings."""
    run = FANOUT * WIDTH
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(level), F.lit(run)), lambda at: F.sha2(F.substring(level, at, F.lit(run)), 256)), "")


def flanks(level: Column, at: Column) -> Column:
    """The siblings before and after the node at a place, as two strings."""
    own = (at * WIDTH).cast("int")
    first = own - own % (FANOUT * WIDTH)
    return F.struct(
        F.substring(level, first + 1, own - first).alias("left"),
        F.substring(level, own + WIDTH + 1, first + (FANOUT - 1) * WIDTH - own).alias("right"),
    )


def blocks_up(spark: SparkSession, nodes: DataFrame) -> DataFrame:
    """Blocks of the trees that the nodes ``(tree, at, digest, ...)`` form, with the way from each to its tree's root.

    ``at`` numbers a tree's nodes from 0.  Rows ``(tree, block, nodes, level0, level1, ..., above, root)``.
    """
    rest = [c for c in nodes.columns if c not in ("tree", "at")]
    rows = nodes.groupBy("tree", F.expr(f"at div {BLOCK}").alias("block")).agg(F.array_sort(F.collect_list(F.struct("at", *rest))).alias("nodes"))
    rows = rows.withColumn("level0", F.array_join("nodes.digest", ""))
    for k in range(BLOCK_LEVELS):
        # One node alone needs no parent, unless the tree has other blocks.
        more = (F.col("block") > 0) | (F.size("nodes") > FANOUT**k)
        rows = rows.withColumn(f"level{k + 1}", F.when(more, parents(F.col(f"level{k}"))))
    top = F.coalesce(*[f"level{k}" for k in range(BLOCK_LEVELS, -1, -1)])
    rows = stored(spark, rows.withColumn("top", top), "digest_blocks")
    if not rows.agg(F.max("block")).first()[0]:
        return rows.withColumn("above", F.expr("cast(array() as array<struct<left: string, right: string>>)")).withColumnRenamed("top", "root")
    tops = rows.select("tree", F.col("block").alias("at"), F.col("top").alias("digest"))
    ways = proofs(blocks_up(spark, tops)).select("tree", F.col("at").alias("block"), F.col("path").alias("above"), "root")
    return rows.drop("top").join(ways, ["tree", "block"])


def proofs(blocks: DataFrame) -> DataFrame:
    """The nodes of all blocks, each with its tree's root and its siblings on every level up to there."""

    def path(node: Column) -> Column:
        at = node["at"] % BLOCK
        levels = []
        for k in range(BLOCK_LEVELS):
            step = F.array(flanks(F.col(f"level{k}"), F.floor(at / FANOUT**k)))
            levels.append(F.when(F.col(f"level{k + 1}").isNotNull(), step).otherwise(F.array().cast("array<struct<left: string, right: string>>")))
        return F.concat(*levels, F.col("above"))

    inner = F.explode(F.transform("nodes", lambda n: F.struct(n.alias("node"), path(n).alias("path"))))
    others = [c for c in blocks.columns if c not in ("nodes", "above", "block") and not c.startswith("level")]
    return blocks.select(*others, inner.alias("n")).select(*others, "n.node.*", "n.path")


def seal(spark: SparkSession, records: DataFrame, group: str, key: str, digest: str = "leaf") -> DataFrame:
    """Add to every record ``subroot``, its group's root, ``root``, that of the table, and ``path``.

    A group's records ascend by ``key``, nulls first; groups ascend bytewise by ``group``, null first.
    While there are several nodes, every 16 consecutive ones become the hash of their digests.
    ``path`` holds the siblings ``(left, right)`` of every level from the record to the
    root; ``folded`` recomputes the root from them.  Repeated records get places of their own.
    Columns named like the new ones are replaced.
    """
    records = records.drop("subroot", "root", "path")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = records.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct(*records.columns).alias("record"))
    numbered = row_numbers(stored(spark, rows, "record_digests"), ["key", "digest"], ["tree"], name="at")
    blocks = blocks_up(spark, numbered.select("tree", "at", "digest", "record")).withColumnRenamed("root", "subroot")
    groups = blocks.where("block = 0").select(F.col("tree").alias("group"), F.col("subroot").alias("digest"))
    groups = row_numbers(groups, ["group"], name="at").withColumn("tree", F.lit(""))
    ways = stored(spark, proofs(blocks_up(spark, groups)).select(F.col("group").alias("tree"), F.col("path").alias("beyond"), "root"), "group_proofs")
    joined = blocks.join(bounded_broadcast(ways, BROADCAST_GROUPS), "tree").withColumn("above", F.concat("above", "beyond")).drop("beyond")
    return proofs(joined).select("record.*", "subroot", "root", "path")


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a record's digest and its siblings."""
    return F.aggregate(path, digest, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def verify_documents(spark: SparkSession, docs: DataFrame, found: str = "found_text") -> DataFrame:
    """Seal the documents as they were and check each with the text found later.

    ``docs`` has the columns ``doc_id, source, lang, n_chars, text`` and ``found``.  Rows ``(doc_id, leaf, subroot, root,
    proof_sha256, folded_root, verified)``: ``proof_sha256`` is the digest of all siblings in order, and
    ``verified`` says whether the root that follows from the text found is the sealed one.
    """
    about = ["doc_id", "source", "lang", "n_chars"]
    records = docs.select("doc_id", "source", record_digest(*about, "text").alias("leaf"), record_digest(*about, found).alias("now"))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return seal(spark, records, "source", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("now"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
