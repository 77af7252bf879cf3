"""Secrets in text: fixed patterns, and a conditional random field beside them.

The field tags every word as begin, inside or outside of a secret. It sees the
word's shape, length and mix of characters, its neighbours and how many digits
the whole text has. It learns from words that the patterns mark in a sample of
texts, and finds secrets that no pattern names by their looks and place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenstat.llm.text import TextBlock, blocks

#: Kind, pattern, group whose length counts, and its least length.
PATTERNS = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
)
LONG_HEX = re.compile(r"[0-9a-f]{24}")
BEGIN, INSIDE, OUTSIDE = range(3)
FEATURES, REACH = 1 << 14, 6
SPANS = "array<struct<kind: string, start: long, end: long>>"


def pattern_spans(text: str) -> list[tuple[str, int, int, int, int]]:
    """(kind, start, end, start and end of the secret itself), by start."""
    found = []
    for kind, pattern, group, least in PATTERNS:
        if (kind == "access" and "AKIA" not in text) or (kind == "hex" and not LONG_HEX.search(text)) or (kind == "assign" and "=" not in text and ":" not in text):
            continue
        found += [(kind, *m.span(), *m.span(group)) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(found, key=lambda s: s[1])


def word_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Eight hashed features of every word; word starts, ends and bounds."""
    starts, ends, bounds = block.words()
    data = block.data
    count = lambda mask: (total := np.concatenate([[0], np.cumsum(mask)]))[ends] - total[starts]
    digits, upper = count((data >= 48) & (data < 58)), count((data >= 65) & (data < 91))
    lower = count(((data >= 97) & (data < 123)) | (data >= 128))
    size = ends - starts
    marks = size - digits - upper - lower
    digit = (data >= 48) & (data < 58)
    turn = np.zeros(len(data), dtype=bool)
    turn[1:] = digit[1:] != digit[:-1]
    turns = np.minimum(count(turn), 7)  # changes between digits and other characters
    length = np.minimum(np.log2(np.maximum(size, 1)) * 2, 15).astype(np.int64)
    part = lambda n: (n * 3 + size - 1) // np.maximum(size, 1)
    shape = ((part(digits) * 4 + part(upper)) * 4 + part(lower)) * 4 + np.minimum(marks, 3)
    filed = np.zeros(len(starts), dtype=np.int64)  # of the whole text
    if len(starts):
        share = np.concatenate([[0], np.cumsum(digits > 0)])
        per_text = (share[bounds[1:]] - share[bounds[:-1]]) * 16 // np.maximum(np.diff(bounds), 1)
        filed = np.repeat(per_text, np.diff(bounds))
    name = (block.hashes(starts, ends) % np.uint64(4096)).astype(np.int64)
    before, after = np.zeros_like(name), np.zeros_like(name)
    before[1:], after[:-1] = name[:-1], name[1:]
    look = shape * 16 + length
    rows = [look, shape * 8 + turns, length * 8 + turns, before + 1, after + 5000, filed * 256 + shape, np.roll(shape, 1) * 16 + length, np.ones_like(look)]
    mixed = [((row + 1) * 2654435761 + i * 40503 * 65537) >> 7 & (FEATURES - 1) for i, row in enumerate(rows)]
    return np.stack(mixed, axis=1), starts, ends, bounds


class SecretField:
    """Linear-chain conditional random field over the three tags."""

    def __init__(self):
        self.weights = np.zeros((FEATURES, 3))
        self.weights[:, OUTSIDE] = 0.0
        self.moves = np.zeros((3, 3))
        self.moves[OUTSIDE, INSIDE] = -8.0  # inside never follows outside

    def fit(self, features: np.ndarray, tags: np.ndarray, rounds: int = 150, rate: float = 0.1) -> SecretField:
        """Maximise the likelihood of equally long tagged windows (n, words)."""
        count, words = tags.shape
        if not count:
            self.weights[:, OUTSIDE] = 1.0
            return self
        flat, second = features.reshape(-1, features.shape[2]), np.full((FEATURES, 3), 1e-6)
        truth = np.eye(3)[tags]
        for _ in range(rounds):
            score = self.weights[features].sum(2)
            ahead, back = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for t in range(1, words):
                ahead[:, t] = score[:, t] + np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.moves, axis=1)
                s = words - 1 - t
                back[:, s] = np.logaddexp.reduce(self.moves + (score[:, s + 1] + back[:, s + 1])[:, None, :], axis=2)
            whole = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
            error = (truth - np.exp(ahead + back - whole)).reshape(-1, 3)
            slope = np.stack([np.bincount(flat.ravel(), np.repeat(error[:, tag], flat.shape[1]), FEATURES) for tag in range(3)], axis=1) - 0.01 * self.weights
            second += slope**2
            self.weights += rate * slope / np.sqrt(second)
            pair = np.exp(ahead[:, :-1, :, None] + self.moves + (score + back)[:, 1:, None, :] - whole[..., None])
            self.moves += rate * (np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:]) - pair.sum((0, 1))) / (count * words) ** 0.5
        self.moves = np.clip(self.moves, -8, 8)
        return self

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
        """Viterbi: word ranges (first, after last) tagged as secrets.

        A secret is in the best path only if its words gain more than the same
        words outside, moves included. So a word is outside for sure if no run
        of words through it can gain enough; running sums bound that for all
        words at once. Only the runs between such words need the recursion.
        """
        score = self.weights[features].sum(1)
        if not len(score):
            return []
        stay = self.moves[OUTSIDE, OUTSIDE]
        inner = self.moves[:OUTSIDE, :OUTSIDE].max() - stay
        edges = max(0.0, self.moves[OUTSIDE, :OUTSIDE].max() - stay) + max(0.0, self.moves[:OUTSIDE, OUTSIDE].max() - stay)
        total = np.concatenate([[0.0], np.cumsum(score[:, :OUTSIDE].max(axis=1) - score[:, OUTSIDE] + inner)])
        best = np.maximum.accumulate(total[:0:-1])[::-1] - np.minimum.accumulate(total[:-1])
        open_ = np.flatnonzero(best + edges - inner >= -1e-6)
        text = np.searchsorted(bounds, open_, side="right")
        found, at = [], 0
        while at < len(open_):
            end = at + 1
            while end < len(open_) and open_[end] == open_[end - 1] + 1 and text[end] == text[at]:
                end += 1
            first, last = int(open_[at]), int(open_[end - 1])
            best, back = score[first] + self.moves[OUTSIDE] * (first != bounds[text[at] - 1]), []
            for word in range(first + 1, last + 1):
                ways = best[:, None] + self.moves
                back.append(ways.argmax(0))
                best = ways.max(0) + score[word]
            tag = int((best + self.moves[:, OUTSIDE] * (last + 1 != bounds[text[at]])).argmax())
            tags = [tag]
            for ways in reversed(back):
                tags.append(tag := int(ways[tag]))
            start = None
            for word, tag in zip(range(first, last + 2), [*reversed(tags), OUTSIDE]):
                if tag != INSIDE and start is not None:
                    found.append((start, word))
                    start = None
                if tag == BEGIN or (tag == INSIDE and start is None):
                    start = word
            at = end
        return found


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of words around what the patterns mark, and as many others."""
    for batch in batches:
        features, tags = [], []
        for low, high, block in blocks(batch.column(0)):
            seen, starts, ends, bounds = word_features(block)
            tag = np.full(len(starts), OUTSIDE)
            for i in range(high - low):
                text = block.data[block.offsets[i] : block.offsets[i + 1]].tobytes().decode()
                for *_, start, end in pattern_spans(text):
                    a, b = (int(block.offsets[i]) + len(text[:x].encode()) for x in (start, end))
                    inside = np.flatnonzero((starts < b) & (ends > a))
                    tag[inside], tag[inside[:1]] = INSIDE, BEGIN
            marked = np.flatnonzero(tag == BEGIN)
            others = np.arange(REACH, len(starts), 97)
            for centre in [*marked.tolist(), *others.tolist()]:
                if REACH <= centre < len(starts) - REACH:
                    features.append(seen[centre - REACH : centre + REACH + 1].astype(np.int32).tobytes())
                    tags.append(tag[centre - REACH : centre + REACH + 1].astype(np.int8).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.binary()), pa.array(tags, pa.binary())], ["features", "tags"])


def train_field(docs: DataFrame, sample_rows: int = 1500) -> SecretField:
    """Learn from the patterns' finds in at most ``sample_rows`` texts of
    ordinary length, those with the smallest hashes among texts that have an
    assignment or an access key and among all others."""
    text = docs.select("text").where(F.octet_length("text").between(1, 20000))
    hit = F.col("text").rlike("AKIA[A-Z0-9]{16}|(?i)(password|secret|token|key)[\"']? *[:=]")
    take = lambda df, n: df.orderBy(F.xxhash64("text")).limit(n)
    sample = take(text.where(hit), sample_rows * 2 // 3).union(take(text.where(~hit), sample_rows // 3))
    rows = sample.mapInArrow(_windows, "features binary, tags binary").collect()
    words = 2 * REACH + 1
    features = np.frombuffer(b"".join(r.features for r in rows), np.int32).reshape(len(rows), words, 8)
    return SecretField().fit(features, np.frombuffer(b"".join(r.tags for r in rows), np.int8).reshape(len(rows), words).astype(np.int64))


def find_secrets(docs: DataFrame, field: SecretField) -> DataFrame:
    """Per row: doc_id and ``spans``, all secrets of its whole text.

    A span has a kind (assign, access, hex or, from the field, tagged), start
    and end in code points, the end exclusive; they are ordered by start, then
    kind in that order. Pattern finds always stay; the field adds spans that
    touch none of them. Null and empty texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind_order = {kind: i for i, (kind, *_) in enumerate(PATTERNS)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            spans = []
            for low, high, block in blocks(batch.column(1)):
                features, starts, ends, bounds = word_features(block)
                tagged: dict[int, list[tuple[int, int]]] = {}
                for first, after in model.decode(features, bounds):
                    text = int(np.searchsorted(bounds, first, side="right")) - 1
                    tagged.setdefault(text, []).append((int(starts[first]), int(ends[after - 1])))
                raw = block.data.tobytes()
                for i in range(high - low):
                    own = raw[block.offsets[i] : block.offsets[i + 1]]
                    base = [s[:3] for s in pattern_spans(own.decode())]
                    more = []
                    for start, end in tagged.get(i, ()):
                        start, end = (len(own[: x - block.offsets[i]].decode()) for x in (start, end))
                        if all(end <= s or start >= e for _, s, e in base):
                            more.append(("tagged", start, end))
                    spans.append([{"kind": k, "start": s, "end": e} for k, s, e in sorted(base + more, key=lambda x: (x[1], kind_order.get(x[0], 9)))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, spans {SPANS}")
