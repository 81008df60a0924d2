"""Repeated stretches of a text: every run of words with a period, by recompression.

The words of many texts are compressed in turns: blocks of one symbol become a symbol, then
pairs of two different ones do, until each text is one symbol.  Equal stretches are
compressed alike except near their ends, so two places are compared by climbing the levels
while their symbols agree and by descending to the first word that differs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditlens.llm.words import mix

# A run has at least this many words, and at least this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
# Bytes of text that are compressed together; a longer text is compressed alone.
GROUP_BYTES = 4 << 20

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


class Level(NamedTuple):
    """Symbols, and how the next level groups them into phrases."""

    symbols: np.ndarray
    phrase: np.ndarray  # the phrase of each symbol
    first: np.ndarray  # the first symbol of each phrase
    last: np.ndarray  # its last symbol
    blocks: bool  # phrases repeat one symbol; otherwise they are pairs or single symbols


def rename(symbols: np.ndarray, first: np.ndarray, joined: np.ndarray, second: np.ndarray, unused: int) -> tuple[np.ndarray, int]:
    """Symbols of phrases: new ones, from ``unused`` on, where symbols were joined."""
    out = symbols[first]
    codes, kinds = pd.factorize((out[joined] << 32) | second)
    out[joined] = codes + unused
    return out, unused + len(kinds)


def compress(symbols: np.ndarray) -> list[Level]:
    """The levels above a sequence in which every negative symbol occurs once and stays apart.

    The first and last symbols must be negative.  On the top level no two other symbols are neighbours.
    """
    levels = []
    unused = int(symbols.max(initial=0)) + 1
    blocks = False
    while True:
        blocks = not blocks
        inner = symbols >= 0
        if not (inner[1:] & inner[:-1]).any():
            break
        starts = np.ones(len(symbols), bool)
        if blocks:
            np.not_equal(symbols[1:], symbols[:-1], out=starts[1:])
            if starts.all():
                continue
        else:
            # Each symbol is a left or a right one; left ones join a right neighbour.
            left = (mix(symbols.astype(np.uint64) + np.uint64(len(levels) << 40)) & np.uint64(1)).astype(bool)
            one = inner[:-1] & inner[1:] & left[:-1] & ~left[1:]
            other = inner[:-1] & inner[1:] & ~left[:-1] & left[1:]
            starts[1:] = ~(one if one.sum() >= other.sum() else other)
        first = np.flatnonzero(starts)
        last = np.append(first[1:], len(symbols)) - 1
        joined = np.flatnonzero(last > first)
        second = (last - first)[joined] if blocks else symbols[last[joined]]
        levels.append(Level(symbols, np.cumsum(starts) - 1, first, last, blocks))
        symbols, unused = rename(symbols, first, joined, second, unused)
    return [*levels, Level(symbols, np.arange(len(symbols)), np.full(len(symbols), -1), np.full(len(symbols), -1), False)]


def first_difference(levels: list[Level], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """The first places from ``a`` on, in the direction ``step``, that differ from those from ``b`` on."""
    a, b = a.copy(), b.copy()

    def advance(level: Level, active: np.ndarray, climb: bool) -> np.ndarray:
        """Move over equal symbols; return those that may climb, as both stand at the edge of a phrase."""
        ready = []
        near, far = (level.first, level.last) if step > 0 else (level.last, level.first)
        while len(active):
            x, y = a[active], b[active]
            same = level.symbols[x] == level.symbols[y]
            active, x, y = active[same], x[same], y[same]
            to_x, to_y = level.phrase[x], level.phrase[y]
            if climb:
                edge = (near[to_x] == x) & (near[to_y] == y)
                ready.append(active[edge])
                active, x, y, to_x, to_y = (v[~edge] for v in (active, x, y, to_x, to_y))
            hop = np.minimum(np.abs(far[to_x] - x), np.abs(far[to_y] - y)) + 1 if level.blocks else 1
            a[active], b[active] = x + step * hop, y + step * hop
        return np.concatenate(ready) if ready else active

    reached = [np.arange(len(a))]
    for level in levels[:-1]:
        up = advance(level, reached[-1], True)
        a[up], b[up] = level.phrase[a[up]], level.phrase[b[up]]
        reached.append(up)
    advance(levels[-1], reached[-1], False)
    for level, down in zip(levels[-2::-1], reached[:0:-1], strict=True):
        near = level.first if step > 0 else level.last
        a[down], b[down] = near[a[down]], near[b[down]]
        advance(level, down, False)
    return a


def candidates(words: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods such that every run holds one of them together with the place a period later.

    Texts stand in ``words`` from long to short, ending at ``ends``.  A run of period q has
    at least ``4 * q - q`` words that equal the one q later, so places that far apart are enough.
    """
    places, periods = [], []
    for q in range(1, int(sizes.max(initial=0)) // LEAST_PERIODS + 1):
        least = max(LEAST_WORDS, LEAST_PERIODS * q)
        long = np.searchsorted(-sizes, -least, side="right")
        if not long:
            break
        end = ends[long - 1]
        hits = np.flatnonzero(words[: end - q : least - q] == words[q:end : least - q]) * (least - q)
        if len(hits):
            # One neighbour at least belongs to the run as well.
            hits = hits[(words[hits + 1] == words[hits + 1 + q]) | (words[hits - 1] == words[hits - 1 + q])]
            places.append(hits)
            periods.append(np.full(len(hits), q))
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and smallest periods of all runs, by start and period."""
    at, period = candidates(words, ends, sizes)
    if not len(at):
        return at, at, period
    levels = compress(words)
    start = first_difference(levels, at, at + period, -1) + 1
    end = first_difference(levels, at, at + period, 1) + period
    # A stretch with a period also has its multiples; the smallest comes first.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    new &= end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without those that only repeat a run's first period."""
    texts = pc.ascii_trim_whitespace(texts.cast(pa.large_string()).fill_null(""))
    lists = pc.ascii_split_whitespace(texts)
    sizes = np.where(pc.equal(texts, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(lists).to_numpy())
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    spelled = lists.take(pa.array(order)).flatten()
    spelled = spelled.filter(pc.not_equal(spelled, ""))

    # A symbol of its own before, between and after the texts keeps runs within them.
    ends = np.cumsum(sizes + 1)
    words = np.empty(len(spelled) + len(sizes) + 1, np.int64)
    inner = np.ones(len(words), bool)
    inner[0] = inner[ends] = False
    words[~inner] = -1 - np.arange(len(sizes) + 1)
    words[inner] = spelled.dictionary_encode().indices.to_numpy()
    start, end, period = find_runs(words, ends, sizes)

    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, end, -1)
    kept = (np.cumsum(depth)[:-1] == 0) & inner
    before = np.concatenate(([0], np.cumsum(kept)))
    bounds = np.append(before[np.append(1, ends[:-1] + 1)], before[-1])
    joined = pc.binary_join(pa.LargeListArray.from_arrays(bounds, spelled.filter(pa.array(kept[inner]))), pa.scalar(" ", pa.large_string()))

    text = np.searchsorted(ends, start)
    runs = pa.StructArray.from_arrays([start - (ends - sizes)[text], end - start, period], ["start", "length", "period"])
    runs = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(sizes) + 1)).astype(np.int32), runs)
    back = pa.array(np.argsort(order))
    return runs.take(back), joined.take(back).cast(pa.string())


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs") -> DataFrame:
    """Add the runs of every text and leave one period of each in it.

    Words are separated by ASCII white space and numbered from 0.  A run is a stretch of at least 6 words
    and at least 4 times its smallest period q, in which words q apart are equal and which no
    neighbouring word continues.  ``runs`` lists ``(start, length, period)`` by start and period.
    ``text`` becomes its words joined by single spaces, without those that lie in a run
    after its first q words.  A null or blank text has no runs and becomes empty; other
    columns stay, one named like ``runs`` is replaced.
    """
    docs = docs.drop(runs)
    names = docs.columns
    place = names.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(runs, T.ArrayType(RUN))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.binary_length(batch.column(place)).fill_null(0).to_numpy(zero_copy_only=False)
            group = np.cumsum(size) // GROUP_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(size)]
            for low, high in zip(cuts, cuts[1:], strict=False):
                if low < high:
                    part = batch.slice(low, high - low)
                    found, texts = collapse(part.column(place))
                    columns = [texts if i == place else part.column(i) for i in range(part.num_columns)]
                    yield pa.RecordBatch.from_arrays([*columns, found], names=[*names, runs])

    return docs.mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the run with most periods, and digests.

    Rows ``(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256)``.
    Of runs with equally many periods the first counts; without runs the four numbers are null.
    ``runs_sha256`` covers the lines ``start,length,period`` of all runs, ``collapsed_sha256`` the text left.
    """
    longest = F.aggregate(
        "runs", F.element_at("runs", 1),
        lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    best = F.when(F.size("runs") > 0, longest)
    return collapse_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
