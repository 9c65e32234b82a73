"""Suffix sorting of one block of text with a difference cover.

Positions that leave 1 or 2 modulo 3 are a difference cover: any two suffixes
meet ranked positions within two bytes.  The cover's suffixes are ranked first;
the rest are then sorted, and merged with them, by a byte or two and the rank
that follows, however long the texts agree.
"""

from __future__ import annotations

import numpy as np


def _packed(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number that sorts like them."""
    out = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for k in (1, 2, 4):
        out[:-k] = out[:-k] << np.uint64(8 * k) | out[k:]
    return out[:len(text)]


def _cover_ranks(words: np.ndarray, cover: np.ndarray, depth: int) -> np.ndarray:
    """Ranks from 1 of the cover's suffixes by their first ``depth`` bytes at least; 0 elsewhere."""
    ranks = np.zeros(len(words) + 3, np.int64)
    names = np.unique(words[cover], return_inverse=True)[1] + 1
    ranks[cover] = names
    known, step = 8, 6  # a multiple of 3 leads from the cover to the cover
    while known < depth and names.max(initial=0) < len(cover):
        follow = np.where(cover + step < len(words), ranks[np.minimum(cover + step, len(words))], 0)
        names = np.unique(names << 32 | follow, return_inverse=True)[1] + 1
        ranks[cover] = names
        known, step = known + step, 2 * step
    return ranks


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """All positions of ``text`` in the order of their suffixes' first ``depth`` bytes."""
    n = len(text)
    position = np.arange(n)
    cover, rest = position[position % 3 != 0], position[::3]
    ranks = _cover_ranks(_packed(text), cover, depth)
    byte = np.concatenate([text, np.zeros(3, np.uint8)]).astype(np.int64)

    def one(p):
        return byte[p] << 40 | ranks[p + 1]

    def two(p):
        return byte[p] << 48 | byte[p + 1] << 40 | ranks[p + 2]

    rest = rest[np.argsort(one(rest), kind="stable")]
    before = (np.searchsorted(np.sort(one(position[1::3])), one(rest))
              + np.searchsorted(np.sort(two(position[2::3])), two(rest)))
    out = np.empty(n, np.int64)
    place = np.maximum.accumulate(before) + np.arange(len(rest))
    taken = np.zeros(n, bool)
    taken[place] = True
    out[place] = rest
    out[~taken] = cover[np.argsort(ranks[cover], kind="stable")]
    return out


def repeated(text: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Group the ``starts`` whose next ``size`` bytes are equal.

    Returns the starts in suffix order and the number of each one's group.
    """
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = suffix_order(text, size + 2)
    order = order[wanted[order]]
    words = _packed(text)
    pairs = np.arange(1, len(order))  # neighbours that agree so far
    for k in [*range(0, size - 8, 8), size - 8]:
        pairs = pairs[words[order[pairs] + k] == words[order[pairs - 1] + k]]
    new = np.ones(len(order), bool)
    new[pairs] = False
    return order, np.cumsum(new) - 1
