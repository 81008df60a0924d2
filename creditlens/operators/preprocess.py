"""Fitted preprocessing: mean imputation, population-sd scaling and alphabetical codes.

Fitting takes one pass for every numeric mean and variance, and a distinct over the
unpivoted categorical values.  Means and sds are applied as literals inside whole-stage
code generation.  Code lists can be as long as the table (free-text answers), so they are
a stored table from the start: numbered by a distributed sort, and applied by a join per column.
Scoring replays the saved state and never refits.

Spark's ``StandardScaler`` divides by the sample sd and ``StringIndexer`` orders by
frequency by default; this module uses the population sd and ascending binary (code
point) order, and scales the *imputed* column, as the survey models expect.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.functions.text import strip_ws
from creditlens.operators.ranks import row_numbers
from creditlens.session import run_dir
from creditlens.sources.sinks import write_parquet

STATE_SCHEMA = "column_name string, kind string, value string, code int, mean double, sd double"

# Code lists up to this length are broadcast to the rows; rows and longer lists are shuffled.
BROADCAST_CODES = 100_000


def _numeric_stats(df: DataFrame, numeric: Sequence[str]) -> dict[str, tuple]:
    """Per column: (mean over non-null, population variance over non-null, non-null count, rows)."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in numeric:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.var_pop(x).alias(f"v_{c}"), F.count(x).alias(f"k_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"v_{c}"], row[f"k_{c}"], row["_n"]) for c in numeric}


def code_table(df: DataFrame, categorical: Sequence[str], *, strip: bool, missing: str | None) -> DataFrame:
    """Distinct values per column, numbered from 0 in binary order, written once.

    Columns are ``column_name``, ``value`` and ``code``.  Nulls become ``missing`` or are left out.
    """
    cols = []
    for c in categorical:
        v = strip_ws(c) if strip else F.col(c)
        cols.append((F.coalesce(v, F.lit(missing)) if missing is not None else v).alias(c))
    long = df.select(*cols).unpivot([], list(categorical), "column_name", "value").filter(F.col("value").isNotNull())
    numbered = row_numbers(long.distinct(), ["value"], ["column_name"], name="code")
    codes = numbered.select("column_name", "value", F.col("code").cast("int").alias("code"))
    return write_parquet(codes, f"{run_dir(df.sparkSession, 'code_table')}/codes")


def code_counts(codes: DataFrame, categorical: Sequence[str]) -> dict[str, int]:
    """How many codes each of the columns has."""
    found = {r["column_name"]: r["n"] for r in codes.groupBy("column_name").agg(F.count("*").alias("n")).collect()}
    return {c: found.get(c, 0) for c in categorical}


@dataclass
class PreprocessState:
    """Fitted means, sds and code lists of one preprocessing fit.

    ``codes`` is the stored table of all code lists (``code_table``), ``sizes`` their lengths.
    """

    means: dict[str, float | None] = field(default_factory=dict)
    sds: dict[str, float | None] = field(default_factory=dict)
    codes: DataFrame | None = None
    sizes: dict[str, int] = field(default_factory=dict)
    strip: bool = True
    missing: str | None = "missing"

    @property
    def numeric(self) -> list[str]:
        return list(self.means)

    @property
    def categorical(self) -> list[str]:
        return list(self.sizes)

    # ------------------------------------------------------------------ fitting
    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        *,
        impute: bool = True,
        strip: bool = True,
        missing: str | None = "missing",
        vocabulary_source: DataFrame | None = None,
    ) -> PreprocessState:
        """Fit over ``df``.  With ``impute`` the sd is that of the mean-imputed column.

        Code lists depend only on which values occur, so they may be read from
        ``vocabulary_source`` instead (for example the table before removing repeated
        copies, which saves a de-duplication shuffle).
        """
        stats = _numeric_stats(df, numeric) if numeric else {}
        means, sds = {}, {}
        for c, (mean, var, k, n) in stats.items():
            means[c] = mean
            if mean is None:
                sds[c] = None
            elif impute:
                # Imputed values sit at the mean, so they add rows but no squared deviation.
                sds[c] = math.sqrt(var * k / n) if n else None
            else:
                sds[c] = math.sqrt(var)
        if not categorical:
            return cls(means, sds, strip=strip, missing=missing)
        codes = code_table(vocabulary_source if vocabulary_source is not None else df, categorical, strip=strip, missing=missing)
        return cls(means, sds, codes, code_counts(codes, categorical), strip, missing)

    # ------------------------------------------------------------------ expressions
    def imputed(self, c: str) -> Column:
        mean = self.means[c]
        x = F.col(c).cast("double")
        return x if mean is None else F.coalesce(x, F.lit(float(mean)))

    def scaled(self, c: str, impute: bool = True) -> Column:
        """(x - mean) / sd, 0 when sd is 0; with ``impute`` a null first becomes the mean."""
        mean, sd = self.means[c], self.sds[c]
        x = self.imputed(c) if impute else F.col(c).cast("double")
        if mean is None or sd is None:
            return F.lit(None).cast("double")
        if sd == 0:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(float(mean))) / F.lit(float(sd))

    def category_text(self, c: str) -> Column:
        v = strip_ws(c) if self.strip else F.col(c)
        return F.coalesce(v, F.lit(self.missing)) if self.missing is not None else v

    # ------------------------------------------------------------------ codes
    def _code_list(self, c: str, value: str, code: str) -> DataFrame:
        """The codes of one column under the given names, marked for broadcast if they are few."""
        codes = self.codes.filter(F.col("column_name") == c).select(F.col("value").alias(value), F.col("code").alias(code))
        return F.broadcast(codes) if self.sizes[c] <= BROADCAST_CODES else codes

    def transform(self, df: DataFrame, keep: Sequence[str] = (), on_unseen: str = "keep", impute: bool = True) -> DataFrame:
        """Model-ready rows: ``keep`` columns, scaled numerics and codes, in fitted order.

        A non-null value that fitting never saw raises (``error``) or gets the code after
        the last (``keep``).  A null without a placeholder stays null.
        """
        if on_unseen not in ("keep", "error"):
            raise ValueError("on_unseen must be 'error' or 'keep'")
        rows = df.select(
            *keep,
            *[self.scaled(c, impute).alias(c) for c in self.numeric],
            *[self.category_text(c).alias(f"_text_{c}") for c in self.categorical],
        )
        for c in self.categorical:
            rows = rows.join(self._code_list(c, f"_text_{c}", f"_code_{c}"), f"_text_{c}", "left")
        unseen = {c: F.col(f"_text_{c}").isNotNull() & F.col(f"_code_{c}").isNull() for c in self.categorical}
        if on_unseen == "error" and unseen and not rows.filter(reduce(or_, unseen.values())).isEmpty():
            raise ValueError("input holds categorical values that were not seen when fitting")
        return rows.select(
            *keep,
            *self.numeric,
            *[F.when(unseen[c], F.lit(self.sizes[c])).otherwise(F.col(f"_code_{c}")).alias(c) for c in self.categorical],
        )

    def inverse(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Undo scaling (z * sd + mean) and encoding (code -> text); imputation stays."""
        outs = []
        for c in self.numeric:
            mean, sd = self.means[c], self.sds[c]
            outs.append(
                (F.lit(None).cast("double") if mean is None else F.col(c) * F.lit(float(sd or 0.0)) + F.lit(float(mean))).alias(c)
            )
        rows = df.select(*keep, *outs, *[F.col(c).alias(f"_code_{c}") for c in self.categorical])
        for c in self.categorical:
            rows = rows.join(self._code_list(c, c, f"_code_{c}"), f"_code_{c}", "left")
        return rows.select(*keep, *self.numeric, *self.categorical)

    # ------------------------------------------------------------------ persistence
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the state as one readable table, and its settings beside it."""
        rows = [(c, "numeric", None, None, self.means[c], self.sds[c]) for c in self.numeric]
        table = spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1)
        if self.codes is not None:
            codes = self.codes.filter(F.col("column_name").isin(*self.categorical)).withColumn("kind", F.lit("categorical"))
            table = table.unionByName(codes, allowMissingColumns=True)
        table.write.mode("errorifexists").parquet(path)
        settings = spark.createDataFrame(
            [(self.strip, self.missing, self.numeric, self.categorical)],
            "strip boolean, missing string, numeric array<string>, categorical array<string>",
        )
        settings.coalesce(1).write.mode("errorifexists").parquet(f"{path}_settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PreprocessState:
        """The saved state, its columns in the order of the fit."""
        settings = spark.read.parquet(f"{path}_settings").first()
        table = spark.read.parquet(path)
        stats = {r["column_name"]: r for r in table.filter(F.col("kind") == "numeric").collect()}
        codes = table.filter(F.col("kind") == "categorical").select("column_name", "value", "code")
        return cls(
            {c: stats[c]["mean"] for c in settings["numeric"]},
            {c: stats[c]["sd"] for c in settings["numeric"]},
            codes,
            code_counts(codes, settings["categorical"]),
            settings["strip"],
            settings["missing"],
        )
