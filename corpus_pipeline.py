"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with their
columns; the last returns the packed pieces.  ``run`` writes every stage's result to the
shared work folder and gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm import ngram_join, packing, secrets, toxicity
from creditlens.llm.storage import stored


# Whole texts go to Python in batches of at most so many rows, which bounds the memory of a task.
BATCH_ROWS = 1_000


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's rows per Arrow batch to ``BATCH_ROWS``; every stage begins with it."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches the threshold of their language."""
    bound_batches(spark)
    model = toxicity.train_on_folder(spark, data_dir)
    rows = stored(spark, docs.withColumn("__row", F.monotonically_increasing_id()), "numbered_documents")
    scored = toxicity.add_score(rows.select("__row", "lang", "text"), model)
    toxic = stored(spark, scored.where(model.rejected(F.col("score"), F.col("lang"))).select("__row"), "toxic_documents")
    return rows.join(toxic, "__row", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Ids may repeat or be null, so rows are told apart by a hash of all their columns; of rows
    that are equal in every column one stays.  Only hashes and ids are written, not the texts.
    """
    bound_batches(spark)
    rows = docs.withColumn("__row", F.xxhash64(*(x for c in docs.columns for x in (F.col(c).isNull(), F.col(c)))))
    groups = ngram_join.jaccard_components(spark, rows.select(F.col("__row").alias("doc_id"), "text"))
    groups = groups.groupBy(F.col("doc_id").alias("__row"), "component_id", "n_shingles").agg(F.count("*").alias("copies"))
    groups = stored(spark, groups.join(rows.select("__row", "doc_id").distinct(), "__row"), "near_copy_groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("first")).select("first.__row")
    dropped = stored(spark, groups.join(first, "__row", "left_anti").select("__row"), "near_copies")
    kept = rows.join(dropped, "__row", "left_anti")
    # Texts without words are nobody's copies, however often they come.
    repeated = stored(spark, groups.where("copies > 1 and n_shingles > 0").join(first, "__row", "left_semi").select("__row"), "repeated_rows")
    if not repeated.isEmpty():
        once = kept.join(repeated, "__row", "left_semi").dropDuplicates(docs.columns)
        kept = kept.join(repeated, "__row", "left_anti").unionByName(once)
    return kept.select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays, with its new length."""
    bound_batches(spark)
    redacted = secrets.redact(docs, secrets.train_by_rules(docs))
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the texts into tokens and pack them into sequences of bounded length."""
    bound_batches(spark)
    return packing.pack_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, data_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
