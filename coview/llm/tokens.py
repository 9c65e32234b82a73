"""Byte-level BPE over whole batches: each distinct word is tokenised once.

The split rule of these tokenizers always starts a new token group at the last
white character before a word (a blank goes with the word, other white space
stands alone).  A text can therefore be cut there, the distinct parts
tokenised once and their ids put together, which gives exactly the ids of
the whole text.  The parts go through ``tiktoken``, whose ranks are read from
the tokenizer file: on short strings it is several times faster than the
library the file is written for, with the same ids.
"""

from __future__ import annotations

from itertools import chain

import numpy as np

from coview.llm.text import WHITE, Texts, binary_array, ranges

# First bytes of the UTF-8 forms of white space outside ASCII: no cut before these.
_MAYBE_WHITE = np.zeros(256, bool)
_MAYBE_WHITE[[0xC2, 0xE1, 0xE2, 0xE3]] = True
# Parts remembered between batches by one Python worker.
CACHE_PARTS = 1_000_000


SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_bpe(path: str):
    """The tokenizer file at ``path`` as a ``tiktoken`` encoding; its special tokens are found in texts too."""
    import tiktoken
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(path)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    # The file writes each byte as a printable character: itself where it has one, else from 256 on.
    plain = {b for b in range(256) if chr(b) in pre_tokenizers.ByteLevel.alphabet()}
    others = (b for b in range(256) if b not in plain)
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in tokenizer.get_vocab(with_added_tokens=True).items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class BatchTokenizer:
    """Ids of whole texts by the tokenizer file at ``path`` (a byte-level BPE of the ``tokenizers`` library)."""

    def __init__(self, path: str):
        self.encoding = byte_bpe(path)
        self.token_bytes = np.array([len(self.encoding.decode_single_token_bytes(i))
                                     for i in range(self.encoding.n_vocab)])
        self.forget()

    def forget(self) -> None:
        self.place: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.at = np.zeros(1, np.int64)

    def _learn(self, parts: list[bytes]) -> None:
        # Parts that begin with a blank and end in ASCII can stand in one text, which is cut again
        # by the tokens' lengths; the others are tokenised one by one.
        joined = [p for p in parts if p[0] == 0x20 and 0x20 < p[-1] < 0x80]
        single = [p for p in parts if not (p[0] == 0x20 and 0x20 < p[-1] < 0x80)]
        ids = np.array(self.encoding.encode(b"".join(joined).decode(), allowed_special="all"), np.int32)
        ends = np.cumsum(np.fromiter(map(len, joined), np.int64, len(joined)))
        self._add(joined, ids, np.searchsorted(np.cumsum(self.token_bytes[ids]), ends) + 1)
        found = [self.encoding.encode(p.decode(), allowed_special="all") for p in single]
        self._add(single, np.array(list(chain.from_iterable(found)), np.int32),
                  np.cumsum(np.fromiter(map(len, found), np.int64, len(found))))

    def _add(self, parts: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        self.place.update(zip(parts, range(len(self.place), len(self.place) + len(parts))))
        self.at = np.concatenate([self.at, self.at[-1] + ends])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, t: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts end to end, and where each text's ids begin."""
        white = WHITE[t.data]
        cut = np.zeros(len(t.data) + 1, bool)
        inner = ~white[1:] & ~_MAYBE_WHITE[t.data[1:]]
        cut[:-2] |= white[:-1] & inner
        cut[1:-1] |= white[:-1] & (t.data[:-1] != 0x20) & inner
        cut[t.offsets] = True
        at = np.flatnonzero(cut)
        coded = binary_array(t.data, at).dictionary_encode()
        parts = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.place) > CACHE_PARTS:
            self.forget()
        if new := [p for p in parts if p not in self.place]:
            self._learn(new)
        place = np.fromiter(map(self.place.__getitem__, parts), np.int64, len(parts))[coded.indices.to_numpy()]
        lengths = self.at[place + 1] - self.at[place]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[ranges(self.at[place], lengths)], total[np.searchsorted(at, t.offsets)]
