"""The packing search against the fewest bins possible."""

import numpy as np
import pytest

from creditlens.llm.packing import best_fit, empty_bins


def fewest(sizes, capacity):
    """The fewest bins, by trying every place of every item."""
    best = len(sizes)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(sizes):
            best = len(rooms)
            return
        for r in range(len(rooms)):
            if rooms[r] >= sizes[i] and rooms[r] not in rooms[:r]:
                place(i + 1, [*rooms[:r], rooms[r] - sizes[i], *rooms[r + 1 :]])
        place(i + 1, [*rooms, capacity - sizes[i]])

    place(0, [])
    return best


def check(sizes, bins, capacity):
    assert sorted(i for items in bins for i in items) == list(range(len(sizes)))
    assert all(items and sizes[items].sum() <= capacity for items in bins)


def test_two_items_change_places_with_one():
    sizes = np.array([8, 1, 1, 3, 4, 7, 6])
    bins = empty_bins(sizes, [[0], [1, 2, 3, 4], [5], [6]], 10)
    check(sizes, bins, 10)
    assert len(bins) == 3


def test_search_comes_closer_to_the_optimum_than_best_fit():
    rng = np.random.default_rng(0)
    missed = left = 0
    for _ in range(800):
        capacity = int(rng.choice([10, 20, 50]))
        sizes = rng.integers(1, capacity * 3 // 4, rng.integers(5, 12))
        first = best_fit(sizes, capacity)
        bins = empty_bins(sizes, first, capacity)
        check(sizes, bins, capacity)
        optimum = fewest(sorted(sizes.tolist(), reverse=True), capacity)
        missed += len(first) > optimum
        left += len(bins) > optimum
    assert missed >= 5 and left <= missed // 4


@pytest.mark.parametrize(("low", "high"), [(1, 1025), (600, 601), (250, 420)])
def test_many_items(low, high):
    sizes = np.random.default_rng(1).integers(low, high, 2_000)
    first = best_fit(sizes, 1024)
    bins = empty_bins(sizes, first, 1024)
    check(sizes, bins, 1024)
    assert len(bins) <= len(first) and (low != 250 or len(bins) < 0.95 * len(first))


def test_nothing_to_pack():
    assert empty_bins(np.empty(0, np.int64), [], 10) == []
