"""Cutting stock by column generation: patterns that fill bins of one capacity.

The linear program over patterns is solved by the revised simplex method.
Instead of listing all patterns, a knapsack dynamic program finds the pattern
worth most at the current prices, until none improves the solution. The size
of the problem is the number of distinct item sizes, not of items.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

# Stop when the bins used are within this share of the lower bound.
GAP = 5e-4


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The value and item counts of the most valuable set of items that fits."""
    price, item = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    price[sizes], item[sizes] = np.maximum(prices, 0), np.arange(len(sizes))  # other sizes stand for waste
    value, left = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        worth = value[:room] + price[room:0:-1]
        left[room] = worth.argmax()
        value[room] = worth[left[room]]
    counts, room = np.zeros(len(sizes), np.int64), capacity
    while room:
        size = room - left[room]
        if price[size] > 0:
            counts[item[size]] += 1
        room = left[room]
    return float(value[capacity]), counts


def solve_relaxation(demand: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row) and how often to use each, as fractions, to cut ``demand`` from the fewest bins."""
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    used = demand / np.diag(patterns)
    for _ in range(50 * len(sizes)):
        prices = inverse.sum(0)
        value, pattern = best_pattern(prices, sizes, capacity)
        if value <= 1 + GAP:
            break
        change = inverse @ pattern
        limits = np.divide(used, change, out=np.full(len(used), np.inf), where=change > 1e-9)
        leaves = int(limits.argmin())
        step = limits[leaves]
        used = np.maximum(used - step * change, 0)
        used[leaves] = step
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
        patterns[:, leaves] = pattern
    return patterns.T.astype(np.int64), used


def pack_rest(rest: np.ndarray, sizes: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Patterns for the few items that rounding leaves: always the largest one that still fits."""
    rest, bins = rest.copy(), []
    while rest.any():
        counts, room = np.zeros_like(rest), capacity
        while len(fits := np.flatnonzero((rest > 0) & (sizes <= room))):
            item = fits[sizes[fits].argmax()]
            take = min(rest[item], room // sizes[item])
            counts[item] += take
            rest[item] -= take
            room -= take * sizes[item]
        bins.append(counts)
    return bins


def cut(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ``{size: items}`` with the number of bins to fill by each; all items of the histogram are placed."""
    if not histogram:
        return []
    sizes = np.array(sorted(histogram), np.int64)
    demand = np.array([histogram[size] for size in sizes.tolist()], np.int64)
    patterns, used = solve_relaxation(demand.astype(float), sizes, capacity)
    times = np.floor(used + 1e-6).astype(np.int64)
    for row in np.argsort(-used):  # rounding errors must not place more items than there are
        while times[row] and ((patterns * times[:, None]).sum(0) > demand).any() and patterns[row].any():
            times[row] -= 1
            if not ((patterns * times[:, None]).sum(0) > demand).any():
                break
    bins = Counter({tuple(pattern): int(n) for pattern, n in zip(patterns.tolist(), times.tolist()) if n})
    for pattern in pack_rest(demand - (patterns * times[:, None]).sum(0), sizes, capacity):
        bins[tuple(pattern.tolist())] += 1
    return [({int(size): n for size, n in zip(sizes, pattern) if n}, times) for pattern, times in bins.items()]
