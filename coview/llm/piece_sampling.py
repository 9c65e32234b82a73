"""Sampled SentencePiece segmentations by forward filtering and backward sampling.

A text is cut before each run of blanks; no piece of the vocabulary crosses
such a place.  For each distinct part the forward pass gives, at every
position, the probabilities of the pieces that can end there.  Segmentations
are then drawn from the end of each part backwards, for all parts of a batch
at once.  The random numbers are hashes of the row's id, the part's place in
its text and the step, so a row is segmented in the same way wherever and
whenever it is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coview.llm.text import Texts, binary_array, chunks, mixed, ranges

# Positions remembered between batches by one Python worker.
CACHE_NODES = 2_000_000
CHUNK = 1 << 20
# Piece ids decoded at once.
DECODED = 500_000


class Pieces:
    """The vocabulary of a SentencePiece model file, as byte strings with a weight each.

    The model's scores are merge ranks, so a piece weighs 1 / (rank + 10), the
    usual falling of word frequencies; ``sharpness`` is the weights' exponent.
    Characters outside the vocabulary are written as byte pieces.
    """

    def __init__(self, path: str, sharpness: float = 1.0):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes_of = [b""] * size
        self.byte_id = np.zeros(256, np.int32)
        state_of, arcs, piece_at = {b"": 0}, [], {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_id[int(piece[1:-1], 16)] = i
                self.bytes_of[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                text = self.bytes_of[i] = piece.replace("▁", " ").encode()
                for k in range(1, len(text) + 1):
                    if text[:k] not in state_of:
                        state_of[text[:k]] = len(state_of)
                        arcs.append((state_of[text[:k - 1]] * 256 + text[k - 1], state_of[text[:k]]))
                piece_at[state_of[text]] = i
        # A prefix tree: state * 256 + byte leads to the next state, which may be a piece.
        arcs.sort()
        self.arc, self.to = (np.array(x, np.int64) for x in zip(*arcs))
        self.piece = np.full(len(state_of), -1, np.int32)
        self.piece[list(piece_at)] = list(piece_at.values())
        scores = np.array([model.get_score(i) for i in range(size)])
        self.log_weight = -sharpness * np.log(np.where(scores > -1e8, 10.0 - scores, 10.0 + size))
        sizes = np.array([len(b) for b in self.bytes_of])
        self.flat = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.size, self.at = sizes, np.cumsum(sizes) - sizes

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the pieces end to end."""
        return self.flat[ranges(self.at[ids], self.size[ids])]

    def matches(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of all pieces in ``data`` that stay before ``ends[start]``."""
        start = np.arange(len(data))
        at, state, found = start, np.zeros(len(data), np.int64), []
        while len(start):
            key = state * 256 + data[at]
            arc = np.minimum(np.searchsorted(self.arc, key), len(self.arc) - 1)
            on = self.arc[arc] == key
            start, at, state = start[on], at[on] + 1, self.to[arc[on]]
            whole = self.piece[state] >= 0
            found.append((start[whole], at[whole], self.piece[state[whole]]))
            inside = at < ends[start]
            start, at, state = start[inside], at[inside], state[inside]
        start, end, piece = (np.concatenate(x) for x in zip(*found))
        # A character that is no piece of its own is written byte by byte.
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        size = np.diff(np.append(lead, len(data)))
        single = np.zeros(len(data), bool)
        place = np.repeat(np.arange(len(lead)), size)
        mine = (data[start] & 0xC0) != 0x80
        single[start[mine & (end - start == size[place[start]])]] = True
        spelled = np.flatnonzero(~single[lead][place])
        return (np.concatenate([start, spelled]), np.concatenate([end, spelled + 1]),
                np.concatenate([piece, self.byte_id[data[spelled]]]))


class Sampler:
    """Draws segmentations for whole batches, remembering the lattices of parts seen before."""

    def __init__(self, pieces: Pieces, seed: int = 0):
        self.pieces, self.seed = pieces, np.uint64(seed)
        self.forget()

    def forget(self) -> None:
        self.last: dict[bytes, int] = {}  # the node at the end of each part
        self.nodes = 0
        self.keys, self.piece, self.back = np.zeros(0), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _learn(self, parts: list[bytes]) -> None:
        """Forward filtering of new parts, all of them one position at a time."""
        if not parts:
            return
        data = np.frombuffer(b"".join(parts), np.uint8)
        size = np.fromiter(map(len, parts), np.int64, len(parts))
        stop = np.cumsum(size)
        begin = np.repeat(stop - size, size)
        start, end, piece = self.pieces.matches(data, np.repeat(stop, size))
        order = np.argsort(end, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        depth = end - begin[start]
        by_depth = np.argsort(depth, kind="stable")
        edges = np.searchsorted(depth[by_depth], np.arange(1, int(size.max()) + 2))
        mass, share = np.zeros(len(data) + 1), np.empty(len(end))  # mass: log, at each end position
        weight = self.pieces.log_weight[piece]
        for a, b in zip(edges[:-1], edges[1:]):
            mine = by_depth[a:b]
            s, e = start[mine], end[mine]
            first = np.flatnonzero(np.diff(e, prepend=-1))
            each = np.diff(np.append(first, len(e)))
            log = weight[mine] + np.where(s == begin[s], 0.0, mass[s])
            top = np.maximum.reduceat(log, first)
            part = np.exp(log - np.repeat(top, each))
            total = np.add.reduceat(part, first)
            mass[e[first]] = top + np.log(total)
            share[mine] = part / np.repeat(total, each)
        # The keys of a node's edges run from its number up to the next one, by their shares.
        first = np.flatnonzero(np.diff(end, prepend=-1))
        so_far = np.cumsum(share)
        each = np.diff(np.append(first, len(end)))
        keys = self.nodes + end - 1 + so_far - np.repeat(so_far[first] - share[first], each)
        keys[first + each - 1] = self.nodes + end[first]
        self.keys = np.concatenate([self.keys, keys])
        self.piece = np.concatenate([self.piece, piece])
        self.back = np.concatenate([self.back, np.where(start == begin[start], -1, self.nodes + start - 1)])
        self.last.update(zip(parts, (self.nodes + stop - 1).tolist()))
        self.nodes += len(data)

    def encode(self, t: Texts, row_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled piece ids of the texts end to end, and where each text's ids begin."""
        blank = t.data == 0x20
        cut = np.zeros(len(t.data) + 1, bool)
        cut[1:-1] = blank[1:] & ~blank[:-1]
        cut[t.offsets] = True
        at = np.flatnonzero(cut)
        coded = binary_array(t.data, at).dictionary_encode()
        parts = coded.dictionary.to_numpy(zero_copy_only=False)
        if self.nodes > CACHE_NODES:
            self.forget()
        self._learn([p for p in parts if p not in self.last])
        node = np.fromiter(map(self.last.__getitem__, parts), np.int64, len(parts))[coded.indices.to_numpy()]
        first = np.searchsorted(at, t.offsets)
        doc = np.repeat(np.arange(len(t)), np.diff(first))
        key = mixed(mixed(row_keys.view(np.uint64) + self.seed)[doc] + np.arange(len(doc)).astype(np.uint64)
                    - first[doc].astype(np.uint64))
        active, drawn, step = np.arange(len(node)), [], 0
        while len(active):
            u = (mixed(key[active] + np.uint64(step)) >> np.uint64(11)) * 2.0 ** -53
            edge = np.searchsorted(self.keys, node[active] + u, "right")
            drawn.append((active, self.piece[edge]))
            node[active] = self.back[edge]
            active = active[node[active] >= 0]
            step += 1
        count = np.zeros(len(node), np.int64)
        for k, (who, _) in enumerate(drawn):
            count[who] = k + 1
        end = np.cumsum(count)
        out = np.empty(int(end[-1]) if len(end) else 0, np.int32)
        for k, (who, ids) in enumerate(drawn):
            out[end[who] - 1 - k] = ids
        return out, np.concatenate([[0], end])[first]


def sampled_pieces(docs: DataFrame, model: str, seed: int = 0, sharpness: float = 1.0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, piece_ids): one segmentation of each whole text, drawn at random but the same in every run.

    ``model`` is the model file's path on every machine.  Rows that share an id
    and a text share the segmentation; a null id counts as 0.  Null and empty
    texts have no pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = Sampler(Pieces(model, sharpness), seed)
        for b in batches:
            keys = b.column(0).fill_null(0).to_numpy()
            for t in chunks(b.column(1), CHUNK):
                ids, at = sampler.encode(t, keys[t.first:t.last])
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(t.first, len(t)),
                     pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids))], names=["id", "piece_ids"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
            .mapInArrow(run, "id long, piece_ids array<int>").withColumnRenamed("id", id_col))


def _slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``DECODED`` ids in a list column; a row is never cut."""
    ends = np.cumsum(batch.column(column).fill_null([]).value_lengths().to_numpy())
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + DECODED, "right")))
        yield batch.slice(first, last - first)
        first = last


def decoded(encoded: DataFrame, model: str, ids_col: str = "piece_ids") -> DataFrame:
    """``encoded`` with a column ``text``: exactly the text that was segmented (null ids: an empty one)."""
    names = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            for b in _slices(batch, names.index(ids_col)):
                ids = b.column(names.index(ids_col)).fill_null([])
                flat = ids.flatten().to_numpy()
                ends = np.concatenate([[0], np.cumsum(pieces.size[flat])])
                at = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
                text = binary_array(pieces.decode(flat), ends[at]).cast(pa.large_string()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*b.columns, text], names=[*names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, text string")
