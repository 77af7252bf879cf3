"""Fast encoding of many texts with a tokenizer of the tokenizers library."""

from __future__ import annotations

import json
import unicodedata
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sirenstat.llm.text import SPACE, TextBlock, blocks, release_memory

KNOWN_WORDS = 1 << 20

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_PLAIN = np.zeros(256, dtype=bool)  # ASCII other than letters and white space
_PLAIN[:128] = ~_LETTER[:128] & ~SPACE[:128]


def byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable Latin-1 bytes as
    themselves, the others as the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {b: chr(b) for b in shown}
    return table | {b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in table)}


def read_spec(path: str) -> str:
    """The tokenizer file's text, to be sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _special_spans(block: TextBlock, raw: bytes, names: list[bytes]):
    """Byte ranges of the names of special tokens inside texts."""
    for name in names:
        at = raw.find(name)
        while at >= 0:
            end = at + len(name)
            if np.searchsorted(block.offsets, at, side="right") == np.searchsorted(block.offsets, end, side="left"):
                yield at, end
            at = raw.find(name, end)


def word_pieces(block: TextBlock, raw: bytes, special: list[bytes]) -> np.ndarray:
    """Cut texts where byte-level BPE tokenizers always do: before white space
    that follows a word, and between a letter and an ASCII mark or digit. What
    lies between two cuts is encoded alike wherever it stands. The name of a
    special token is a piece of its own. A text with
    other white space than ASCII's stays in one piece."""
    data = block.data
    space = SPACE[data]
    cut = np.zeros(len(data), dtype=bool)
    if len(data) > 1:
        letter = _LETTER[data]
        accented = np.zeros(len(data), dtype=bool)  # second byte of a Latin-1 letter
        accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut[1:] = (space[1:] & ~space[:-1]) | (_PLAIN[data[1:]] & (letter | accented)[:-1])
    a, b, c = (np.concatenate([data[i:], np.zeros(i, np.uint8)]) for i in range(3))
    odd = (((a == 0xC2) & ((b == 0x85) | (b == 0xA0))) | ((a == 0xE1) & (b == 0x9A) & (c == 0x80))
           | ((a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF)))
           | ((a == 0xE2) & (b == 0x81) & (c == 0x9F)) | ((a == 0xE3) & (b == 0x80) & (c == 0x80)))
    for text in np.unique(np.searchsorted(block.offsets, np.flatnonzero(odd), side="right") - 1):
        cut[block.offsets[text] : block.offsets[text + 1]] = False
    for start, end in _special_spans(block, raw, special):
        cut[start:end] = False
        cut[start] = True
        cut[end : end + 1] = True
    full = np.diff(block.offsets) > 0
    cut[block.offsets[:-1][full]] = True
    return np.flatnonzero(cut)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values (ascending), where one of each stands, and for every
    value its index among them. Any place will do, so the sort need not be stable."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    which = np.empty(len(values), dtype=np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], order[new], which


class Encoder:
    """Encodes texts to ids, each distinct piece of text only once.

    Remembers up to ``KNOWN_WORDS`` pieces between calls. No special tokens are
    added, but their names inside a text give their ids, as the library does it.
    """

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.lowers = "Lowercase" in json.dumps(json.loads(spec)["normalizer"])
        self.letters = byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.starts, self.ids = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.uint32)

    def _plain_word(self, piece: str) -> str | None:
        """The piece as the model takes it, if it is a single Latin word."""
        word = piece.strip(" \t\n\r\f\v") if self.lowers else piece.removeprefix(" ")
        if not word.isalpha():
            return None
        if word.isascii():  # most words: these bytes are written as themselves
            return word.lower() if self.lowers else self.letters[32] + word if piece[0] == " " else word
        if max(word) > "ÿ":
            return None
        if self.lowers:
            piece = unicodedata.normalize("NFC", word).lower()
        return "".join(map(self.letters.__getitem__, piece.encode()))

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        found: list[list[int]] = [[]] * len(pieces)
        rest = []
        for i, piece in enumerate(pieces):
            word = self._plain_word(piece)
            if word is None:
                rest.append(i)
            else:
                found[i] = [token.id for token in self.model.tokenize(word)]
        for i, encoding in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)):
            found[i] = encoding.ids
        self.slots.update(zip(hashes, range(len(self.slots), len(self.slots) + len(hashes))))
        lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))])

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block, and each text's bounds among them."""
        raw = block.data.tobytes()
        starts = word_pieces(block, raw, self.special)
        if not len(starts):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(block) + 1, dtype=np.int64)
        ends = np.append(starts[1:], len(block.data))
        distinct, one, which = _distinct(block.hashes(starts, ends))
        if len(self.slots) > KNOWN_WORDS:
            self._forget()
        keys = distinct.tolist()
        slots = np.fromiter(map(self.slots.get, keys, repeat(-1)), np.int64, len(keys))
        new, known = np.flatnonzero(slots < 0), len(self.slots)
        at = one[new]
        self._learn(distinct[new].tolist(), [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        slots[new] = np.arange(known, known + len(new))
        slots = slots[which]
        lengths = self.starts[slots + 1] - self.starts[slots]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(self.starts[slots] - total[:-1], lengths)]
        return ids, total[np.searchsorted(starts, block.offsets)]


_encoders: dict[int, Encoder] = {}


def encoder(spec: str) -> Encoder:
    """The worker process's encoder for a tokenizer, kept until the task ends: an
    idle worker's memory is missing elsewhere on its machine."""
    key = hash(spec)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(spec)
    return _encoders[key]


def release_encoder() -> None:
    """Forget the encoder at the end of a task."""
    _encoders.clear()
    release_memory()


def encode_column(column: pa.Array, spec: str, end_id: int):
    """Each row's ids with the end id appended."""
    coder = encoder(spec)
    for low, high, block in blocks(column):
        ids, bounds = coder.encode(block)
        for i in range(high - low):
            yield np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id))
