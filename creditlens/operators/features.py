"""Domain features of business profiles, from dates, times and amounts entered as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.functions.dates import hour_from_time_text, parse_date_text
from creditlens.functions.text import normalise_code


def age_years(birth_text: Column | str, as_of: str) -> Column:
    """Year of ``as_of`` minus the birth year (birthdays ignored); null for unreadable dates."""
    return (F.year(F.lit(as_of).cast("date")) - F.year(parse_date_text(birth_text))).cast("int")


def tenure_years(start_text: Column | str, as_of: str) -> Column:
    """Whole days from the start date to ``as_of`` divided by 365.25 (negative if later)."""
    return F.datediff(F.lit(as_of).cast("date"), parse_date_text(start_text)) / F.lit(365.25)


def weekly_hours(open_text: Column | str, close_text: Column | str, days: Column | str) -> Column:
    """(closing hour - opening hour) * days open; minutes dropped, overnight gives negative."""
    d = F.col(days) if isinstance(days, str) else days
    return ((hour_from_time_text(close_text) - hour_from_time_text(open_text)) * d).cast("bigint")


def turnover(sales: Column | str, inventory: Column | str) -> Column:
    """Sales divided by inventory; null when either is null or inventory is 0."""
    s = F.col(sales) if isinstance(sales, str) else sales
    i = F.col(inventory) if isinstance(inventory, str) else inventory
    return F.when(i != 0, s.cast("double") / i.cast("double"))


def one_hot(c: Column | str, values: Sequence[str], prefix: str) -> list[Column]:
    """0/1 indicators ``<prefix><value>`` of the normalised value; null and others give zeros."""
    v = normalise_code(c)
    return [F.when(v == x, 1).otherwise(0).cast("int").alias(f"{prefix}{x}") for x in values]


def value_shares(df: DataFrame, c: str, out: str = "segment") -> DataFrame:
    """Rows per non-null normalised value and their share of all rows (nulls in the total)."""
    counts = df.groupBy(normalise_code(c).alias(out)).agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct value: the total over this small table runs in one task.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(out, "n", (F.col("n") / total).alias("share")).filter(F.col(out).isNotNull())
