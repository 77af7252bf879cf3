"""Finding benchmark items inside training documents.

Containment search with MinHash sketches of the items, in SQL functions only:

1. Items are partitioned by size. An item's sketch is the k smallest hashes of
   its shingles, with k just over the number that may be missing for the
   largest item of its partition. A document that contains enough of an item
   therefore always holds a shingle of its sketch.
2. Documents are scanned once, however long. A bitmap of fixed size tells which
   of their shingles may be in any item; only those are kept.
3. Documents and items that meet in a sketch shingle are verified by exact
   containment of the shingles themselves.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_WORDS = 1 << 14


def _with_words(text: Column, make: Callable[[Column], Column]) -> Column:
    """``make(words)`` for the words of a text. They are bound as a lambda
    variable, so the text is split once however often they are used."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t\n\x0B\f\r]+"), "")
    return F.get(F.transform(F.array(words), make), F.lit(0))


def _starts(words: Column, width: int) -> Column:
    """Indices where a shingle starts; a text with fewer words has one."""
    return F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))).otherwise(F.array().cast("array<int>"))


def _hash(words: Column, start: Column, width: int) -> Column:
    return F.xxhash64(*[F.get(words, start + i) for i in range(width)])


def _shingle(words: Column, start: Column, width: int) -> Column:
    return F.array_join(F.slice(words, start + 1, width), " ")


def _item_sketches(items: DataFrame, width: int, threshold: float) -> DataFrame:
    """item_id, its distinct shingles and those in its sketch."""
    shingles = _with_words(F.col("text"), lambda w: F.array_distinct(F.transform(_starts(w, width), lambda i: _shingle(w, i, width))))
    items = items.select("item_id", shingles.alias("shingles")).where(F.size("shingles") > 0).distinct()
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1) - 1  # of the size partition
    missing = F.floor(largest * (1 - threshold) + 1e-9).cast("int")
    ordered = F.sort_array(F.transform("shingles", lambda s: F.struct(F.xxhash64(s).alias("hash"), s.alias("shingle"))))
    return items.withColumn("sketch", F.slice(ordered, F.lit(1), missing + 1)["shingle"])


def _bitmap(items: DataFrame, width: int) -> Column:
    """Hashes of all item shingles as a constant array of ``BITMAP_WORDS``
    words, whose size does not depend on the number of items."""
    hashes = _with_words(F.col("text"), lambda w: F.transform(_starts(w, width), lambda i: _hash(w, i, width)))
    words = (items.select(F.explode(hashes).alias("hash"))
             .groupBy(F.shiftright("hash", 6).bitwiseAND(BITMAP_WORDS - 1).alias("id"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(hash & 63 as int)))").alias("bits")))
    bits = np.zeros(BITMAP_WORDS, dtype=np.int64)
    for row in words.collect():
        bits[row.id] = row.bits
    return F.lit(bits)


def _in_bitmap(bits: Column, value: Column) -> Column:
    word = F.get(bits, F.shiftright(value, 6).bitwiseAND(BITMAP_WORDS - 1).cast("int"))
    return F.getbit(word, value.bitwiseAND(63).cast("int")) == 1


def find_contaminated(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Documents (doc_id, text) that hold at least ``threshold`` of the word
    shingles of an item (item_id, text).

    Returns doc_id, text_key (``xxhash64`` of the text, which tells apart rows
    that share a doc_id), item_id, n_found, n_shingles and containment, once
    for repeated rows. Words are compared in lower case. A text with fewer
    words than ``width`` is a single shingle, so such an item is found only as
    a whole document. Null, empty and blank texts never match; a null doc_id or
    item_id is returned as such. Other columns are ignored.
    """
    sketches = _item_sketches(items, width, threshold)
    bits = _bitmap(items, width)
    found = _with_words(F.col("text"), lambda w: F.array_distinct(F.transform(
        F.filter(_starts(w, width), lambda i: _in_bitmap(bits, _hash(w, i, width))), lambda i: _shingle(w, i, width))))
    # explode_outer, as explode would repeat the whole expression in a filter
    met = (docs.select("doc_id", F.xxhash64("text").alias("text_key"), found.alias("found"))
           .select("*", F.explode_outer("found").alias("shingle"))
           .join(sketches.select("item_id", "shingles", F.explode("sketch").alias("shingle")), "shingle"))
    shared = F.size(F.array_intersect("found", "shingles"))
    return (met.select("doc_id", "text_key", "item_id", shared.alias("n_found"), F.size("shingles").alias("n_shingles"))
            .where(F.col("n_found") >= threshold * F.col("n_shingles") - 1e-9).distinct()
            .withColumn("containment", F.col("n_found") / F.col("n_shingles")))


def remove_contaminated(docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item."""
    texts = find_contaminated(docs, items, width, threshold).select(F.col("text_key").alias("leaked")).distinct()
    return docs.join(texts, F.xxhash64(docs.text) == texts.leaked, "left_anti")
