"""Encoding texts through their distinct pieces.

A tokenizer takes several microseconds for every word. Corpora repeat words, so
a task encodes each distinct piece once and puts the ids of whole texts
together with array operations. Texts are cut before white space and before ASCII
punctuation that follows an ASCII letter or digit. Tokenizers that never join
characters across these places give the same ids for a text and for its pieces.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd

from tallyfs.llm.words import hash_ranges, take_ranges, text_bytes

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_ALNUM = np.zeros(256, bool)
_ALNUM[[b for b in range(128) if chr(b).isalnum()]] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = True
# Such a piece is one word for any tokenizer, so its model can take it directly.
_LATIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+").fullmatch
ENCODED_AT_ONCE = 10_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level
    tokenizers: itself where it is printable in Latin-1, else one from U+0100
    on, in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


_SPELLING = dict(enumerate(byte_characters()))


def spell(data: bytes) -> str:
    """Bytes as the characters that stand for them."""
    return data.decode("latin-1").translate(_SPELLING)


class PieceEncoder:
    """Token ids of whole text columns; keeps what it has encoded.

    ``symbols`` gives the model's symbols for a Latin word that may follow one
    space, as the tokenizer would pass them on to its model.
    """

    def __init__(self, tokenizer, symbols: Callable[[str], str], most_pieces: int = 500_000):
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.symbols = symbols
        self.most_pieces = most_pieces
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, texts: list[str], hashes: list[int]) -> None:
        found = [[t.id for t in self.model.tokenize(self.symbols(text))] if _LATIN_WORD(text) else None
                 for text in texts]
        rest = [k for k, ids in enumerate(found) if ids is None]
        for a in range(0, len(rest), ENCODED_AT_ONCE):
            some = rest[a:a + ENCODED_AT_ONCE]
            for k, e in zip(some, self.tokenizer.encode_batch_fast([texts[k] for k in some], add_special_tokens=False)):
                found[k] = e.ids
        at = len(self.starts) - 1
        self.slots.update(zip(hashes, range(at, at + len(found))))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        new = np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum()))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, new])

    def encode(self, column) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in ``column``, and where each text's ids start
        (one more position at the end). Null texts have no ids."""
        data, bounds = text_bytes(column)
        white = _WHITE[data]
        cut = white.copy()
        cut[1:] &= ~white[:-1]
        cut[1:] |= _PUNCTUATION[data[1:]] & _ALNUM[data[:-1]]
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        piece, distinct = pd.factorize(hash_ranges(data, starts, ends[:len(starts)]))
        known = distinct.tolist()
        if len(self.slots) + len(known) > self.most_pieces:
            self._clear()
        missing = [k for k, h in enumerate(known) if h not in self.slots]
        if missing:
            first = np.zeros(len(known), np.int64)
            first[piece[::-1]] = np.arange(len(piece))[::-1]
            raw = data.tobytes()
            at = first[missing]
            self._learn([raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())],
                        [known[k] for k in missing])
        slot = np.fromiter((self.slots[h] for h in known), np.int64, len(known))[piece]
        sizes = self.starts[slot + 1] - self.starts[slot]
        before = np.concatenate([[0], np.cumsum(sizes)])
        return take_ranges(self.ids, self.starts[slot], sizes), before[np.searchsorted(starts, bounds)]
