"""The saved scoring bundle: fitted preprocessing, feature manifest and a fitted model.

A bundle folder holds three parts written by Spark:

    state/     the preprocessing state table (means, sds, code lists)
    manifest/  the ordered training features, (position, feature)
    model/     a ``PipelineModel`` of a ``VectorAssembler`` and the classifier

Scoring loads all three and replays them: categorical values unseen in training get one
extra code, nothing is refitted, and inputs are checked against the manifest first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.operators.preprocess import PreprocessState

FEATURES_COL = "features"


@dataclass
class ScoringBundle:
    state: PreprocessState
    manifest: list[str]
    model: PipelineModel

    # ------------------------------------------------------------------ scoring
    def check(self, df: DataFrame) -> None:
        """Fail when an input lacks a manifest feature."""
        missing = [c for c in self.manifest if c not in df.columns]
        if missing:
            raise ValueError(f"input lacks manifest features: {missing}")

    def features(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Raw answers -> preprocessed manifest features, replaying the saved state."""
        self.check(df)
        ready = self.state.transform(df, keep=list(keep), on_unseen="keep")
        return ready.select(*keep, *self.manifest)

    def score_prepared(self, prepared: DataFrame) -> DataFrame:
        """Apply the model to preprocessed features; adds ``probability`` (class 1) and ``prediction``."""
        scored = self.model.transform(prepared)
        probs = vector_to_array("probability") if "probability" in scored.columns else None
        out = scored
        if probs is not None:
            out = out.withColumn("_probs", probs).withColumn("probability", F.col("_probs")[1])
            out = out.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
        else:
            out = out.withColumn("raw_score", vector_to_array("rawPrediction")[1])
            out = out.withColumn("prediction", (F.col("raw_score") > 0).cast("int"))
        return out.drop(FEATURES_COL, "rawPrediction")

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        return self.score_prepared(self.features(df, keep))

    # ------------------------------------------------------------------ persistence
    def save(self, spark: SparkSession, path: str) -> None:
        self.state.save(spark, f"{path}/state")
        self.model.write().save(f"{path}/model")
        # Last, as a bundle counts as finished once it has its manifest.
        spark.createDataFrame(list(enumerate(self.manifest)), "position int, feature string").coalesce(1).write.parquet(
            f"{path}/manifest"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ScoringBundle:
        state = PreprocessState.load(spark, f"{path}/state")
        manifest = [r["feature"] for r in spark.read.parquet(f"{path}/manifest").orderBy("position").collect()]
        return cls(state, manifest, PipelineModel.load(f"{path}/model"))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The saved manifest of a bundle as (position, feature)."""
    return spark.read.parquet(f"{path}/manifest")
