"""Packing token sequences of bounded length by best fit and swap-based local search."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.llm.bpe import encoder, read_vocabulary, text_steps
from creditlens.llm.storage import stored

END_OF_TEXT = 2
CAPACITY = 1024
# Pieces that one task packs; the more, the fewer sequences stay partly empty.
GROUP_PIECES = 60_000
# Times that the search gathers room and still empties no bin before it ends.
PASSES = 3


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Items, longest first, each put where it leaves the least room; returns the items of each bin."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has r tokens of room
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        if room > size:
            by_room[room - size].append(at)
            rooms |= 1 << (room - size)
    return bins


def subset_sums(sizes: list[int]) -> int:
    """Bit t is set if one item, or two together, have t tokens."""
    one = two = 0
    for size in sizes:
        two |= one << size
        one |= 1 << size
    return one | two


class UnderfullBins:
    """Bins with room, by the room they have and by the sums of one or two of their items."""

    def __init__(self, sizes: list[int], bins: list[list[int]], capacity: int) -> None:
        self.sizes = sizes
        self.held = [list(b) for b in bins]
        self.room = [capacity - sum(sizes[i] for i in b) for b in bins]
        self.sums = [0] * len(bins)
        self.by_room: dict[int, dict[int, None]] = {}
        # All sums that some bin of a room has; a bin that left may have been the last with one.
        self.any_sum: dict[int, int] = {}
        for b, room in enumerate(self.room):
            if room > 0:
                self.enter(b)

    def enter(self, b: int) -> None:
        self.sums[b] = subset_sums([self.sizes[i] for i in self.held[b]])
        self.by_room.setdefault(self.room[b], {})[b] = None
        self.any_sum[self.room[b]] = self.any_sum.get(self.room[b], 0) | self.sums[b]

    def leave(self, b: int) -> None:
        members = self.by_room[self.room[b]]
        del members[b]
        if not members:
            del self.by_room[self.room[b]], self.any_sum[self.room[b]]

    def exchange(self, size: int, own: int) -> tuple[int, int, int] | None:
        """How to carry most of an item over to some bin: tokens carried, the bin, tokens given back.

        The item's bin has ``own`` tokens of room.  The other must end with less, so squared fills grow.
        """
        best = None
        for room in sorted(self.by_room):
            if room >= size:
                if room - size < own:
                    return size, next(iter(self.by_room[room])), 0
                continue
            least = size - room
            while True:
                sums = self.any_sum[room] >> least
                back = least + (sums & -sums).bit_length() - 1
                if not sums or size - back <= max(0, room - own, best[0] if best else 0):
                    break
                to = next((b for b in self.by_room[room] if self.sums[b] >> back & 1), None)
                if to is None:
                    self.any_sum[room] ^= 1 << back
                    continue
                best = size - back, to, back
                break
        return best

    def chosen(self, b: int, total: int) -> list[int]:
        """One item of a bin, or two, with that many tokens together."""
        seen: dict[int, int] = {}
        for i in self.held[b]:
            if self.sizes[i] == total:
                return [i]
        for i in self.held[b]:
            if total - self.sizes[i] in seen:
                return [seen[total - self.sizes[i]], i]
            seen[self.sizes[i]] = i
        raise ValueError("no such items")


    def swap(self, item: int, b: int, given: list[int], to: int) -> None:
        """Put an item of ``b``, which is not entered itself, into ``to`` and take the given ones back."""
        gain = self.sizes[item] - sum(self.sizes[i] for i in given)
        if self.room[to] > 0:
            self.leave(to)
        self.held[b] = [x for x in self.held[b] if x != item] + given
        self.held[to] = [x for x in self.held[to] if x not in given] + [item]
        self.room[to] -= gain
        self.room[b] += gain
        if self.room[to] > 0:
            self.enter(to)

    def undo(self, item: int, b: int, given: list[int], to: int) -> None:
        """Take back a ``swap``."""
        gain = self.sizes[item] - sum(self.sizes[i] for i in given)
        if self.room[to] > 0:
            self.leave(to)
        self.held[b] = [x for x in self.held[b] if x not in given] + [item]
        self.held[to] = [x for x in self.held[to] if x != item] + given
        self.room[to] += gain
        self.room[b] -= gain
        self.enter(to)

    def carry(self, b: int) -> list[tuple[int, int, list[int], int]]:
        """Carry as much as possible out of ``b``, largest items first, and return the exchanges made."""
        done = []
        going = True
        while going and self.held[b]:
            going = False
            for item in sorted(self.held[b], key=lambda i: -self.sizes[i]):
                found = self.exchange(self.sizes[item], self.room[b])
                if found:
                    _, to, back = found
                    done.append((item, b, self.chosen(to, back) if back else [], to))
                    self.swap(*done[-1])
                    going = True
                    break
        return done


def empty_bins(sizes: np.ndarray, bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Empty underfull bins into others by exchanges that each increase the sum of squared fills.

    From the emptiest bin up, each item moves to another underfull bin where it fits, or changes
    places with any one or two items of such a bin that carry over the most tokens.  If that
    doesn't empty a bin, its exchanges are taken back, since they would fill room that
    another bin may need.  When no bin can be emptied so, a pass keeps its exchanges, which gathers
    the room in fewer bins and opens new ways.  The search ends when ``PASSES`` of these in a
    row lead to no empty bin, when no exchange is left, or when the room left is less than a bin.
    """
    state = UnderfullBins(sizes.tolist(), bins, capacity)
    spare = sum(state.room)
    keep, kept = False, 0
    while spare >= capacity and kept <= PASSES:
        emptied = changed = False
        for b in sorted((b for some in state.by_room.values() for b in some), key=lambda b: (-state.room[b], b)):
            if not 0 < state.room[b] < capacity or spare < capacity:
                continue
            state.leave(b)
            done = state.carry(b)
            if not state.held[b]:
                emptied = True
                spare -= capacity
                continue
            if not keep:
                for exchange in reversed(done):
                    state.undo(*exchange)
            changed = changed or bool(done)
            state.enter(b)
        if not emptied and not changed:
            break
        kept = 0 if emptied else kept + (not keep)
        keep = not emptied and not keep
    return [sorted(x) for x in state.held if x]


def token_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end: int = END_OF_TEXT, vocabulary: str | None = None) -> DataFrame:
    """Encode every text, end it with ``end``, and cut it if longer than ``capacity``.

    Rows ``(key, piece, start, length, ids_crc32)``.  All pieces of a cut text are full
    except perhaps the first; a null text is empty, so it is its end alone.
    """
    content = read_vocabulary(vocabulary)
    rows = docs.select(F.col(key), F.col(text).cast("string"))
    schema = rows.select(F.col(key), F.lit(0).alias("piece"), *(F.lit(0).cast("long").alias(c) for c in ("start", "length", "ids_crc32"))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(content)
        for batch in batches:
            for at, texts in text_steps(batch.column(1)):
                owner, piece, start, length, crc = [], [], [], [], []
                for i, ids in enumerate(bpe.encode(texts)):
                    ids = np.append(ids, end).astype("<u4")
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        owner.append(at + i)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        crc.append(zlib.crc32(ids[a:b].tobytes()))
                columns = [batch.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc))]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with a ``length`` of 1 to ``capacity``.

    Pieces are dealt evenly into groups by their place in the table and each group is packed
    in one task, so its memory has a bound at any size of the table.  Pieces of a full length
    are sequences by themselves.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def run(group: pa.Table) -> pa.Table:
        sizes = group.column("length").to_numpy()
        bins = empty_bins(sizes, best_fit(sizes, capacity), capacity)
        sequence, offset = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
        first = group.column("__group")[0].as_py() << 32
        for k, members in enumerate(bins):
            sequence[members] = first + k
            offset[members] = np.cumsum([0, *sizes[members][:-1]])
        return group.drop_columns("__group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return dealt.groupBy("__group").applyInArrow(run, schema)


def pack_documents(spark, docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Every document's tokens packed into sequences of at most ``capacity``.

    Rows ``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)``, one per piece.
    """
    return pack(stored(spark, token_pieces(docs, capacity=capacity), "token_pieces"), capacity)


def pack_table(spark, data_dir: str) -> DataFrame:
    """``pack_documents`` over the documents of a data folder."""
    return pack_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
