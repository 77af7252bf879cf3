"""Language-model scores from a probabilistic suffix tree.

A state is a context, a sequence of what stands before the next symbol, with a
distribution of that symbol. It is kept if it is frequent enough and diverges
from the context without its first symbol, with whose distribution it is
smoothed; a symbol is scored in the longest kept context.

The tree has two parts. Within a word, the symbols are bytes, and contexts have
up to six of them, reaching back to the space before the word at most. This part
is learned from the counts of distinct words and spells new ones. A known word
has its own count, of which a part goes to what the tree spells. Above that, the
symbols are words and contexts the one or two words before, over all training
texts (:mod:`sirenstat.llm.word_contexts`). A text begins and ends with a mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenstat.llm.scratch import Scratch
from sirenstat.llm.text import TextBlock, blocks
from sirenstat.llm.word_contexts import ROWS, grow_contexts, key_filter, may_hold, runs, with_marks
from sirenstat.sources.storage import checkpointed

DEPTH = 6
SPACE, END = 32, 10
#: Words and runs of words that every task holds; the others are looked up by a join.
FREQUENT = 1 << 20
#: Taken from the count of every known word and given to the tree's spelling.
DISCOUNT = 0.5


def _distinct_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, TextBlock]:
    """Hash of every distinct word of the texts (ascending), for each word in
    order the index of its hash, each text's bounds, and the distinct words."""
    hashes, bounds, done, texts = [], [np.zeros(1, np.int64)], 0, []
    for _, _, block in blocks(column, lower=True):
        starts, ends, cuts = block.words()
        hashes.append(block.hashes(starts, ends))
        own, first = np.unique(hashes[-1], return_index=True)
        texts.append((own, block.data, starts[first], ends[first]))
        bounds.append(cuts[1:] + done)
        done += len(starts)
    distinct, which = np.unique(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), return_inverse=True)
    left, pieces, sizes, order = np.ones(len(distinct), dtype=bool), [], [], []
    for own, data, low, high in texts:
        place = np.searchsorted(distinct, own)
        new = left[place]
        left[place] = False
        low, size, place = low[new], (high - low)[new], place[new]
        ends = np.cumsum(size)
        pieces.append(data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - ends + size, size)])
        sizes.append(size)
        order.append(place)
    offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]) if sizes else np.zeros(1, np.int64)
    words = TextBlock(np.concatenate(pieces) if pieces else np.zeros(0, np.uint8), offsets)
    return distinct, which, np.concatenate(bounds), (words, np.concatenate(order) if order else np.zeros(0, np.int64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct, which, _, (words, order) = _distinct_words(batch.column(0))
        times = np.bincount(which, minlength=len(distinct))[order]
        spelled = pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(words.offsets.astype(np.int64)), pa.py_buffer(words.data)])
        yield pa.RecordBatch.from_arrays([pa.array(distinct[order].view(np.int64)), spelled.cast(pa.binary()), pa.array(times, pa.int64())],
                                         ["hash", "word", "n"])
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int64()), pa.array([bytes([END])], pa.binary()), pa.array([batch.num_rows], pa.int64())],
                                         ["hash", "word", "n"])


def _symbols(words: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every symbol of the words with the packed six symbols before it (zero
    before the word's opening space), and the word it belongs to. The end
    symbol stands alone, without a closing space."""
    sizes = np.diff(words.offsets)
    ended = np.zeros(len(words), dtype=bool)
    ended[sizes == 1] = words.data[words.offsets[:-1][sizes == 1]] == END
    lengths = sizes + np.where(ended, 1, 2)  # opening and closing space
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
    symbols = np.full(len(owner), SPACE, dtype=np.uint64)
    inner = (place > 0) & (place <= sizes[owner])
    symbols[inner] = words.data
    context = np.zeros(len(owner), dtype=np.uint64)
    for back in range(1, DEPTH + 1):
        there = place[back:] >= back
        context[back:] |= np.where(there, symbols[:-back] << np.uint64(8 * (back - 1)), np.uint64(0))
    scored = place > 0
    return symbols[scored].astype(np.uint8), context[scored], owner[scored]


def _suffix(context: np.ndarray, depth: int) -> np.ndarray:
    return context & np.uint64((1 << (8 * depth)) - 1)


@dataclass
class SuffixTree:
    """Kept contexts by depth (packed, ascending) and, for every context, a row
    of log10 probabilities of the 256 next symbols."""

    contexts: list[np.ndarray]
    rows: list[np.ndarray]

    def word_scores(self, words: TextBlock) -> np.ndarray:
        """log10 probability of each word with the space that closes it."""
        symbols, context, owner = _symbols(words)
        score, open_ = np.zeros(len(symbols)), np.arange(len(symbols))
        for depth in range(len(self.contexts) - 1, -1, -1):
            kept = self.contexts[depth]
            if not len(kept):
                continue
            suffix = _suffix(context[open_], depth)
            at = np.minimum(np.searchsorted(kept, suffix), len(kept) - 1)
            known = kept[at] == suffix
            score[open_[known]] = self.rows[depth][at[known], symbols[open_[known]]]
            open_ = open_[~known]
        return np.bincount(owner, score, len(words))


def _count_contexts(depth: int, parents: np.ndarray):
    """Count next symbols in the contexts of one depth whose shorter context is
    among ``parents``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, words in blocks(batch.column(0)):
                times = np.asarray(batch.column(1).slice(low, high - low))
                symbols, context, owner = _symbols(words)
                own = _suffix(context, depth)
                if depth:
                    full = (own >> np.uint64(8 * (depth - 1))) > 0
                    full &= np.isin(_suffix(context, depth - 1), parents)
                    own, symbols, owner = own[full], symbols[full], owner[full]
                keys, which = np.unique((own << np.uint64(8)) | symbols, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.bincount(which, times[owner], len(keys)).astype(np.int64))], ["key", "n"])
    return run


def grow_tree(counts: DataFrame, least_share: float = 2e-5, divergence: float = 10.0, pull: float = 4.0) -> SuffixTree:
    """Learn a tree from (word, n) rows.

    A context needs ``least_share`` of all symbols, so a depth has at most
    1 / ``least_share`` of them however large the corpus, and the divergence
    from its shorter context, times its count, must reach ``divergence`` nats.
    ``pull`` is the weight of the shorter context's distribution.
    """
    contexts, rows, least = [], [], 0.0
    before = np.full((1, 256), 1 / 256)
    frequent, smooth = np.zeros(1, np.uint64), before
    for depth in range(DEPTH + 1):
        table = counts.select("word", "n").mapInArrow(_count_contexts(depth, frequent), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        table = table.withColumn("context", F.shiftrightunsigned("key", 8))
        enough = table.groupBy("context").agg(F.sum("n").alias("total")).where(F.col("total") >= max(1.0, least))
        found = table.join(enough, "context").select("key", "n").toPandas()
        if not len(found):
            break
        key = found["key"].to_numpy(np.int64).view(np.uint64)
        own, which = np.unique(key >> np.uint64(8), return_inverse=True)
        times = np.zeros((len(own), 256))
        times[which, (key & np.uint64(255)).astype(int)] = found["n"]
        total = times.sum(1, keepdims=True)
        if depth == 0:
            least, parent = least_share * total.sum(), before
        else:
            parent = smooth[np.searchsorted(frequent, _suffix(own, depth - 1))]
        now = (times + pull * parent) / (total + pull)
        told = (times * np.log(np.where(times > 0, times / total / parent, 1))).sum(1)
        keep = (told >= divergence) | (depth == 0)
        contexts.append(own[keep])
        rows.append(np.log10(now[keep]).astype(np.float32))
        frequent, smooth = own, np.where(keep[:, None], now, parent)
    return SuffixTree(contexts, rows)


def _word_chances(tree, total: int, distinct_words: int):
    """log10 probability of each counted word (hash, word, n) without context."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spelled = [tree.value.word_scores(words) for _, _, words in blocks(batch.column(1))]
            n = np.asarray(batch.column(2))
            p = (np.maximum(n - DISCOUNT, 0) + DISCOUNT * distinct_words * 10.0 ** np.concatenate([np.zeros(0), *spelled])) / max(total, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(np.log10(p).astype(np.float32))], ["key", "n", "chance"])
    return run


def _frequent(table: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Keys (ascending), counts and values of the rows with the most ``times``,
    fewer than ``FREQUENT``, and the ``times`` that all of them exceed."""
    sizes = table.groupBy("times").agg(F.count("*").alias("rows")).orderBy(F.desc("times")).toArrow()
    over = np.cumsum(sizes["rows"].to_numpy()) >= FREQUENT
    most = int(sizes["times"][int(np.argmax(over))].as_py()) if over.any() else -1
    rows = table.where((F.col("times") > most) & (F.col("key") != 0)).select("key", "n", "value").toArrow()
    # one row that no word has, so that a lookup always finds a place
    keys, counts, values = (np.append(rows[c].to_numpy(), 0) for c in ("key", "n", "value"))
    order = np.argsort(keys.view(np.uint64))
    return keys.view(np.uint64)[order], counts[order], values[order], most


def _pick(words: TextBlock, chosen: np.ndarray) -> TextBlock:
    sizes = np.diff(words.offsets)[chosen]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return TextBlock(words.data[np.arange(offsets[-1]) + np.repeat(words.offsets[:-1][chosen] - offsets[:-1], sizes)], offsets)


def _score(tree, known, kept_runs, scale: float):
    """Per text: number of tokens, both scores of its frequent words and runs,
    the number of these words, and what else is to be looked up: words with what
    the tree gives them, and runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (hashes, counts, values), kept = tree.value, known.value, kept_runs.value

        def look(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
            return at, hashes[at] == keys

        for batch in (whole.slice(low, ROWS) for whole in batches for low in range(0, whole.num_rows, ROWS)):
            distinct, which, bounds, (words, order) = _distinct_words(batch.column(1))
            at, found = look(distinct)
            spelled, new = np.zeros(len(distinct)), np.flatnonzero(~found[order])
            for low in range(0, len(new), 100_000):
                part = new[low : low + 100_000]
                spelled[order[part]] = model.word_scores(_pick(words, part))
            text = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            frequent = found[which]
            base = np.log10((counts[at] + 0.1) / scale)
            score, base, met = (np.bincount(text, x, batch.num_rows).astype(float) for x in (values[at][which] * frequent, base[which] * frequent, frequent))
            rare = np.flatnonzero(~frequent)
            rows, keys, looks = [text[rare]], [distinct[which[rare]]], [spelled[which[rare]]]
            tokens, owner = with_marks(distinct[which], bounds)
            for inside, _, _, own in runs(tokens):
                ends = np.flatnonzero(inside & may_hold(kept, own))
                at, found = look(own[ends])
                score += np.bincount(owner[ends[found]], values[at[found]], batch.num_rows)
                rows.append(owner[ends[~found]])
                keys.append(own[ends[~found]])
                looks.append(np.full(len(rows[-1]), np.nan))
            rows, keys, looks = (np.concatenate(x) for x in (rows, keys, looks))
            order = np.argsort(rows, kind="stable")
            cuts = np.searchsorted(rows[order], np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds) + 1), pa.array(score), pa.array(base), pa.array(met.astype(np.int64)),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(
                     [pa.array(keys[order].view(np.int64)), pa.array(looks[order].astype(np.float32), from_pandas=True)], ["key", "spelled"]))],
                ["doc_id", "n_tokens", "score", "base", "known", "rare"])
    return run


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every ``text`` of ``docs`` with a tree learned from ``training``.

    Returns per row: doc_id, n_tokens (words and the end), n_known (those that
    occur in the training texts), train_tokens, base_score (log10 probability
    under single-token frequencies, smoothed by 0.1) and score (that of the
    suffix tree). Null, empty and blank texts have only the end. Without
    training texts every token is unknown. Other columns are ignored.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        counts = scratch.save(training.select("text").mapInArrow(_count_words, "hash long, word binary, n long")
                              .groupBy("hash", "word").agg(F.sum("n").alias("n")).where("n > 0"))
        total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        scale = total + 0.1 * (distinct + 1)
        tree = spark.sparkContext.broadcast(grow_tree(counts))
        words = scratch.save(counts.mapInArrow(_word_chances(tree, total, distinct), "key long, n long, chance float"))
        values = grow_contexts(training, words, scratch)
        table = scratch.save(words.select("key", "n", F.col("n").alias("times"), F.col("chance").alias("value"))
                             .union(values.select("key", F.lit(0).cast("long"), "times", "value"))
                             .groupBy("key").agg(F.sum("n").alias("n"), F.sum("times").alias("times"), F.sum("value").cast("float").alias("value")))
        *frequent, most = _frequent(table)
        scored = scratch.save(docs.select("doc_id", "text").mapInArrow(
            _score(tree, spark.sparkContext.broadcast(frequent), spark.sparkContext.broadcast(key_filter(table.where("n = 0"))), scale),
            "doc_id long, n_tokens long, score double, base double, known long, rare array<struct<key: long, spelled: float>>")
            .withColumn("row", F.monotonically_increasing_id()))
        new = float(np.log10(DISCOUNT * max(distinct, 1) / max(total, 1)))  # the share of new words, which the tree spells
        rare = scored.select("row", F.explode("rare").alias("token")).select("row", "token.*")
        is_word = F.col("spelled").isNotNull()
        looked = (rare.join(table.where(F.col("times") <= most).select("key", "n", "value"), "key", "left")
                  .where("spelled is not null or value is not null").groupBy("row")
                  .agg(F.sum(F.when(is_word, F.log10((F.coalesce("n", F.lit(0)) + 0.1) / scale))).alias("more"), F.count(F.when(F.col("n") > 0, 1)).alias("met"),
                       F.sum(F.coalesce("value", F.col("spelled") + new, F.lit(0.0))).alias("told")))
        ends = table.where("key = 0").select("n", "value").first() or (0, new)
        return checkpointed(scored.join(looked, "row", "left").select(
            "doc_id", "n_tokens", (F.col("known") + F.coalesce("met", F.lit(0)) + int(ends[0] > 0)).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("more", F.lit(0.0)) + float(np.log10((ends[0] + 0.1) / scale))).alias("base_score"),
            (F.col("score") + F.coalesce("told", F.lit(0.0)) + ends[1]).alias("score")))
