"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp, 1982)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Sequence
from functools import cache

# Step size of the window count search, as a fraction of the lower bound. The minimum step is 1.
STEP_FRACTION = 0.004


def pack_windows(
    lengths: Sequence[int], capacity: int, most: int | None = None
) -> list[list[int]] | None:
    """Pack items into balanced windows of at most `capacity` and return each one's item indices.

    The window count is found by exponential search from its lower bound until no window exceeds
    the capacity, followed by binary search over the last interval. Returns None after a single
    attempt if `most` windows are not enough.
    """
    if not lengths:
        return []
    if max(lengths) > capacity:
        raise ValueError(f"an item of {max(lengths)} fits no window of {capacity}")
    num_large_items = sum(2 * length > capacity for length in lengths)
    min_windows = max(-(-sum(lengths) // capacity), num_large_items, 1)
    most = most or len(lengths)
    candidate_counts = [
        *range(min_windows, most, math.ceil(min_windows * STEP_FRACTION)),
        most,
    ]
    cached_partition = cache(lambda num_windows: partition(lengths, num_windows))

    def fits(num_windows: int) -> bool:
        return (
            num_windows >= min_windows
            and max(load for load, _ in cached_partition(num_windows)) <= capacity
        )

    if not fits(most):
        return None
    low = high = 0
    while not fits(candidate_counts[high]):
        low, high = high + 1, min(2 * high + 2, len(candidate_counts) - 1)
    return [
        items
        for _, items in cached_partition(
            candidate_counts[bisect_left(candidate_counts, True, low, high, key=fits)]
        )
    ]


def partition(lengths: Sequence[int], num_windows: int) -> list[tuple[int, list[int]]]:
    """Split items into at most `num_windows` balanced windows, returned as (load, item indices).

    Each item starts as its own partial partition. The two with the largest difference between their
    maximum and minimum load are merged, pairing the heaviest windows with the lightest, until one
    remains. A partial partition is stored as a min-heap of its non-empty windows.
    """
    queue = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, tiebreaker, max_load, windows = heapq.heappop(queue)
        _, _, other_max_load, other_windows = heapq.heappop(queue)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        # The heaviest windows on each side pair with empty ones, so only the lightest are merged.
        overlap = range(len(windows) + len(other_windows) - num_windows)
        ascending = [heapq.heappop(windows) for _ in overlap]
        descending = reversed([heapq.heappop(other_windows) for _ in overlap])
        pairs = zip(ascending, descending, strict=True)
        merged = [
            (load + other_load, items + other_items)
            for (load, items), (other_load, other_items) in pairs
        ]
        for window in (*other_windows, *merged):
            heapq.heappush(windows, window)
        max_load = max(max_load, other_max_load, *(load for load, _ in merged))
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(queue, (min_load - max_load, tiebreaker, max_load, windows))
    return queue[0][3] if queue else []
