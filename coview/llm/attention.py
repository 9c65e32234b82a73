"""A small causal self-attention model over subword ids, in numpy.

One layer: each position attends to itself and the positions before it in its window,
and corrects what a table of counts says about the class of the next id.

The next class is chosen in two steps, its group and its place in the group, so a position costs
about 2 * sqrt(n) numbers for n classes instead of n.  That makes it affordable to learn from every text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

WIDTH, HIDDEN = 16, 32
WINDOW = 32
# Positions at a window's start that an earlier window has scored; they only give context.
OVERLAP = 8
_PAST = np.tril(np.ones((WINDOW, WINDOW), np.float32))


def group_size(n_classes: int) -> int:
    return int(np.ceil(n_classes ** 0.5))


def shapes(n_classes: int) -> dict[str, tuple[int, ...]]:
    d, size = WIDTH, group_size(n_classes)
    groups = -(-n_classes // size)
    return {"embed": (n_classes, d), "place": (WINDOW, d), "query": (d, d), "key": (d, d), "value": (d, d), "mix": (d, d),
            "up": (d, HIDDEN), "up_bias": (HIDDEN,), "down": (HIDDEN, d), "group": (d, groups), "member": (groups, d, size)}


def initial(n_classes: int, seed: int = 1) -> np.ndarray:
    """Random weights end to end; the output layers start small, so that the table's word counts at first."""
    draw, parts = np.random.default_rng(seed), []
    for name, shape in shapes(n_classes).items():
        scale = {"embed": 0.3, "place": 0.3, "up_bias": 0, "group": 0.02, "member": 0.02}.get(name, 0.7 * shape[0] ** -0.5)
        parts.append(draw.normal(size=shape).ravel() * scale)
    return np.concatenate(parts).astype(np.float32)


def views(flat: np.ndarray, n_classes: int) -> dict[str, np.ndarray]:
    """The weights by name, as parts of ``flat``."""
    out, at = {}, 0
    for name, shape in shapes(n_classes).items():
        size = int(np.prod(shape))
        out[name] = flat[at:at + size].reshape(shape)
        at += size
    return out


@dataclass
class Model:
    """Weights as views into one array, so that optimising and averaging work on the whole.

    ``table[i, j]`` is the logarithm of how likely class j follows class i by their counts.
    """

    flat: np.ndarray
    table: np.ndarray
    w: dict[str, np.ndarray] = field(init=False)

    def __post_init__(self):
        n, size = len(self.table), group_size(len(self.table))
        self.w = views(self.flat, n)
        each = np.full((n, -(-n // size) * size), -np.inf, self.table.dtype)
        each[:, :n] = self.table
        each = each.reshape(n, -1, size)
        top = each.max(axis=2, keepdims=True)
        whole = top + np.log(np.exp(each - top).sum(axis=2, keepdims=True))
        self.groups, self.members = whole[..., 0], each - whole

    def _forward(self, x: np.ndarray) -> tuple:
        w, shape = self.w, (*x.shape, WIDTH)
        e = (w["embed"][x] + w["place"]).reshape(-1, WIDTH)  # positions end to end, as all layers but one take them
        q, k, v = ((e @ w[n]).reshape(shape) for n in ("query", "key", "value"))
        a = q @ (k * np.float32(WIDTH ** -0.5)).transpose(0, 2, 1)
        np.exp(np.minimum(a, 60, out=a), out=a)
        a *= _PAST
        a /= (a @ np.ones(WINDOW, a.dtype))[..., None]
        seen = (a @ v).reshape(-1, WIDTH)
        h = e + seen @ w["mix"]
        u = h @ w["up"]
        u += w["up_bias"]
        np.maximum(u, 0, out=u)
        return e, q, k, v, a, seen, h, u, h + u @ w["down"]

    def _odds(self, z: np.ndarray, x: np.ndarray, y: np.ndarray, use: np.ndarray) -> tuple:
        """What the positions ``use`` say about the group of y, and about y among the classes of that group.

        Positions are sorted by group, so that those of one group share a product; ``at`` tells where each was.
        """
        at = np.flatnonzero(use)
        group, member = np.divmod(y.ravel()[at], self.members.shape[2])
        order = np.argsort(group.astype(np.int16), kind="stable")
        at, group, member = at[order], group[order], member[order]
        z, before = z[at], x.ravel()[at]
        edges = np.searchsorted(group, np.arange(self.members.shape[1] + 1))
        parts = [(g, slice(i, j)) for g, (i, j) in enumerate(zip(edges[:-1], edges[1:])) if i < j]
        groups, members = z @ self.w["group"], self.members[before, group]
        groups += self.groups[before]
        for g, rows in parts:
            members[rows] += z[rows] @ self.w["member"][g]
        return at, order, parts, z, (groups, group), (members, member)

    def log_probs(self, x: np.ndarray, y: np.ndarray, use: np.ndarray) -> np.ndarray:
        """Natural log-probability of class y after x (windows x WINDOW) at the positions ``use``."""
        _, order, _, z, *steps = self._odds(self._forward(x)[-1], x, y, use)
        found, rows = np.empty(len(z), z.dtype), np.arange(len(z))
        found[order] = sum(logits[rows, chosen] - np.log(np.exp(logits) @ np.ones(logits.shape[1], z.dtype))
                           for logits, chosen in steps)
        return found

    def gradient(self, x: np.ndarray, y: np.ndarray, use: np.ndarray) -> np.ndarray:
        """Gradient of the mean loss over the positions ``use``."""
        w, flat = self.w, np.zeros_like(self.flat)
        g = views(flat, len(self.table))
        e, q, k, v, a, seen, h, u, z = self._forward(x)
        at, _, parts, used, *steps = self._odds(z, x, y, use)
        for p, chosen in steps:
            np.exp(p, out=p)
            p /= (p @ np.ones(p.shape[1], p.dtype))[:, None]
            p[np.arange(len(p)), chosen] -= 1
            p /= len(p)
        groups, members = steps[0][0], steps[1][0]
        g["group"][:] = used.T @ groups
        dused = groups @ w["group"].T
        for n, rows in parts:
            g["member"][n] = used[rows].T @ members[rows]
            dused[rows] += members[rows] @ w["member"][n].T
        dz = np.zeros_like(z)
        dz[at] = dused
        du = (dz @ w["down"].T) * (u > 0)
        g["down"][:], g["up"][:], g["up_bias"][:] = u.T @ dz, h.T @ du, du.sum(axis=0)
        dh = dz + du @ w["up"].T
        g["mix"][:] = seen.T @ dh
        dseen = (dh @ w["mix"].T).reshape(v.shape)
        da = dseen @ v.transpose(0, 2, 1)
        da -= ((da * a) @ np.ones(WINDOW, a.dtype))[..., None]
        da *= a
        da *= np.float32(WIDTH ** -0.5)
        de = dh.copy()
        for name, d in (("query", da @ k), ("key", da.transpose(0, 2, 1) @ q), ("value", a.transpose(0, 2, 1) @ dseen)):
            g[name][:] = e.T @ d.reshape(e.shape)
            de += d.reshape(e.shape) @ w[name].T
        g["place"][:] = de.reshape(*x.shape, WIDTH).sum(axis=0)
        order = np.argsort(x.astype(np.int16), axis=None, kind="stable")
        first = np.flatnonzero(np.diff(x.ravel()[order], prepend=-1))
        g["embed"][x.ravel()[order[first]]] = np.add.reduceat(de[order], first, axis=0)
        return flat


class Adam:
    def __init__(self, size: int, rate: float):
        self.rate, self.mean, self.square, self.step = rate, np.zeros(size, np.float32), np.zeros(size, np.float32), 0

    def update(self, flat: np.ndarray, grad: np.ndarray) -> None:
        self.step += 1
        self.mean += 0.1 * (grad - self.mean)
        self.square += 0.01 * (grad * grad - self.square)
        flat -= self.rate * (self.mean / (1 - 0.9 ** self.step)) / (np.sqrt(self.square / (1 - 0.99 ** self.step)) + 1e-8)
