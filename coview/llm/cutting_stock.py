"""Cutting-stock patterns for a histogram of lengths, by column generation.

The linear program asks for the fewest bins that hold every item, where a
column is a pattern: how many items of each length go into one bin.  Columns
are priced by a knapsack over the current dual values and enter the basis
until no pattern can improve it.
"""

from __future__ import annotations

import numpy as np

# Stop once the bound proves the solution within this share of the best.
GAP = 1e-3


def knapsack(values: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable pattern: ``values[i]`` is the value of one item of length i + 1."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        fit = min(room, len(values))
        total = values[:fit] + best[room - fit:room][::-1]
        k = int(np.argmax(total))
        if total[k] > best[room - 1] + 1e-12:
            best[room], last[room] = total[k], k + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(values), np.int64), capacity
    while room > 0:
        if last[room]:
            pattern[last[room] - 1] += 1
            room -= last[room]
        else:
            room -= 1
    return pattern


def fractional(demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row) and how often the linear program uses each."""
    used = np.flatnonzero(demand)
    need = demand[used].astype(float)
    patterns = np.zeros((len(used), len(demand)), np.int64)
    patterns[np.arange(len(used)), used] = capacity // (used + 1)
    inverse = np.diag(1.0 / patterns[np.arange(len(used)), used])
    amount = inverse @ need
    for _ in range(40 * len(used) + 100):
        dual = inverse.sum(0)
        values = np.zeros(len(demand))
        values[used] = np.maximum(dual, 0)
        column = knapsack(values, capacity)
        worth = float(values @ column)
        if worth <= 1 + GAP:  # total / worth is a lower bound of the optimum
            break
        change = inverse @ column[used]
        ratio = np.where(change > 1e-9, amount / np.maximum(change, 1e-9), np.inf)
        leave = int(np.argmin(ratio))
        step = ratio[leave]
        row = inverse[leave] / change[leave]
        inverse -= np.outer(change, row)
        inverse[leave] = row
        amount = np.maximum(amount - step * change, 0)
        amount[leave] = step
        patterns[leave] = column
    return patterns, amount


def rounded(demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """(times, pattern) pairs that together hold exactly the ``demand[i]`` items of length i + 1.

    The fractional amounts are rounded down.  What remains is less than a bin
    for each pattern, whatever the demand, and is packed longest first.
    """
    demand = np.asarray(demand, np.int64)
    out, left = [], demand.copy()
    if not demand.any():
        return out
    patterns, amount = fractional(demand, capacity)
    for k in np.argsort(-amount, kind="stable"):
        pattern, need = patterns[k], patterns[k] > 0
        times = min(int(amount[k] + 1e-9), int((left[need] // pattern[need]).min()))
        if times:
            out.append((times, pattern))
            left -= times * pattern
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        while room:
            fits = np.flatnonzero(left[:room] > pattern[:room])
            if not len(fits):
                break
            size = int(fits[-1]) + 1
            take = min(room // size, int(left[size - 1] - pattern[size - 1]))
            pattern[size - 1] += take
            room -= take * size
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        out.append((times, pattern))
        left -= times * pattern
    return out
