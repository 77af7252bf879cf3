"""Near-duplicate join of documents on their five-word shingles.

Two documents link when ``|A & B| / |A | B|`` of their shingle sets reaches a
threshold. The join is exact and never compares all pairs:

1. A set of n shingles is hashed into a sketch of B words, each the XOR of the
   hashes that fall into it. One differing shingle changes one word, so the
   number of differing words never exceeds the symmetric difference, which for
   linked sets of a and b shingles is at most ``(1 - t) / (1 + t) * (a + b)``.
2. Sets are compared within bands of sizes (a set near the lower edge also
   joins the band below its own, see :func:`_bands`). With more words than
   possible differences, linked sets must agree in a word (pigeonhole), so
   equal words are the join keys. Words that no shingle fell into say nothing;
   they are keys only for the rare sets with too many of them.
3. Under every key, each set is first compared with one representative, the
   set with the largest part of its keys shared, which in a group of edited
   copies is the original or close to it; what links is one component. Only
   sets of *different* components that still share keys are then compared.
   Either comparison is made only if the sets share as many keys as a link
   of their sizes implies.
4. Two sets x and y compared with the same representative r are not compared
   with each other for what they have from r. With Dx and Dy as their symmetric
   differences from r, ``x ^ y = Dx ^ Dy``. If x does not link with r, a link of
   x and y implies (triangle inequality) that Dx and Dy overlap, and at least by
   ``(|Dx| + |Dy| - most) / 2``, where ``most`` is what linked sets of their
   sizes differ in. So the few differences are the join keys, each set leaves
   out the commonest ones up to that overlap, and they also settle whether the
   two link. Sets with little from r link only if they share shingles that it
   lacks; those are their keys.
5. Linked sets share more keys than one: a twelfth of the smaller set's size
   more. So before step 3 compares sets of different components, each set
   leaves out that many of its keys, those that most sets have. What is shared
   and left out is at most what the set with more keys left out has lost, so a
   key remains in common. A passage in thousands of documents that are
   otherwise different is thereby no key for most of them.
6. Where many sets still meet under a key (``BUSY_KEY``), the key is left out, and
   the sets that have it are joined on their shingles themselves. Linked sets
   share at least ``t`` of either's shingles, so each keeps only its rarest,
   ``1 - t`` of them and one more, and a shared passage shorter than that
   brings no two sets together. How often a shingle occurs is first counted in
   a table of fixed size, so a set never writes the shingles that it alone has,
   nor those that it can leave out.

So a group of thousands of near copies costs about as many comparisons as it
has members, linked or not, while no link between different components is
missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sirenstat.llm.scratch import Scratch
from sirenstat.llm.text import blocks, mix, shingle_hashes
from sirenstat.operators.components import connected_components
from sirenstat.sources.storage import checkpointed

MEMBER_BITS = 24
#: Share of its keys that a set must have from a leading set to be compared with
#: it. Links do not depend on it, only how many pairs are left for later.
LED_SHARE = 0.1
#: Linked sets share one key and one more for so many shingles of the smaller.
SHINGLES_PER_SPARE = 12
#: Pairs that may meet under one key before its sets are joined on shingles. The
#: result does not depend on it.
BUSY_KEY = 200
#: Size of the table in which shingles are counted, and of the parts it is added
#: up in. Shingles that fall together only seem more frequent than they are.
COUNTER_BITS = 22
PART_BITS = 14


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's sorted distinct shingle hashes."""
    for low, _, block in blocks(column, lower=True):
        starts, ends, bounds = block.words()
        hashes, cuts = shingle_hashes(block.hashes(starts, ends), bounds, width)
        for i in range(len(block)):
            yield low + i, np.unique(hashes[cuts[i] : cuts[i + 1]])


def _set_id(shingles: np.ndarray) -> int:
    """One 64-bit id for equal sets."""
    return int(mix(np.array([np.sum(mix(shingles), dtype=np.uint64) + np.uint64(len(shingles))]))[0].astype(np.int64))


def differences(total: float, threshold: float) -> int:
    """Largest symmetric difference of linked sets with ``total`` shingles."""
    return int(total * (1 - threshold) / (1 + threshold) + 1e-9)


def sketch_words(band: int, threshold: float) -> int:
    """Words in the sketches of a band: more than linked sets can differ in and
    the spare ones, with room for about twice the words that stay empty."""
    largest = 2 ** (band + 1) - 1
    filled = differences(2 * largest, threshold) + 1 + largest // SHINGLES_PER_SPARE
    return int(1.06 * filled + 1.2 * filled**0.5) + 4


def _bands(size: int, threshold: float) -> list[int]:
    """Band k takes sizes from 2^k to 2^(k+1) - 1, and the smaller sets that
    could link with one of those."""
    band = size.bit_length() - 1
    return [band, band + 1] if size >= threshold * 2 ** (band + 1) else [band]


def sketch_keys(shingles: np.ndarray, threshold: float) -> list[tuple[np.ndarray, int, bool]]:
    """The join keys of a set for each of its bands, hashed (band, position,
    word) triples, and their least number without chance gaps: linked sets
    share at least the smaller such number less their :func:`differences`. The
    last value tells that too many words are empty for the spare keys."""
    size, out = len(shingles), []
    for band in _bands(size, threshold):
        words = sketch_words(band, threshold)
        place = ((shingles >> np.uint64(32)) * np.uint64(words)) >> np.uint64(32)  # ascending like the hashes
        cuts = np.flatnonzero(np.diff(place, prepend=np.uint64(words)))
        filled, value = place[cuts], np.bitwise_xor.reduceat(mix(shingles), cuts)
        empty = words - len(filled)
        most = differences(size + min(size / threshold, 2 ** (band + 1) - 1), threshold)
        spare = size // SHINGLES_PER_SPARE
        need = min(words, most + 1 + empty + spare)
        if need - empty <= most:  # too many gaps: they are keys as well
            gaps = np.setdiff1d(np.arange(words, dtype=np.uint64), filled)
            filled, value = np.concatenate([filled, gaps]), np.concatenate([value, np.zeros(len(gaps), dtype=np.uint64)])
        first = filled < np.uint64(need)
        keys = mix(value[first] ^ mix(filled[first] * np.uint64(64) + np.uint64(band + 1)))
        out.append((keys.view(np.int64), need - empty, spare > 0 and need - empty < most + 1 + spare))
    return out


def _describe(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes = [], []
            for _, shingles in _sets(batch.column(1), width):
                ids.append(_set_id(shingles) if len(shingles) else None)
                sizes.append(len(shingles))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())],
                                             ["doc_id", "n_shingles", "set_id"])
    return run


def _keys(width: int, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                keys, ids, sizes, least, scant = [], [], [], [], []
                for _, shingles in _sets(batch.column(0).slice(part, 1000), width):
                    if not len(shingles) or (set_id := _set_id(shingles)) in seen:
                        continue
                    if len(seen) < 1 << 20:  # repeats only cost time
                        seen.add(set_id)
                    for own, number, few in sketch_keys(shingles, threshold):
                        keys.append(own)
                        ids.append(set_id)
                        sizes.append(len(shingles))
                        least.append(number)
                        scant.append(few)
                lengths = [len(k) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64)),
                     pa.array(np.repeat(np.array(ids, np.int64), lengths)),
                     pa.array(np.repeat(np.array(sizes, np.int32), lengths)),
                     pa.array(np.repeat(np.array(least, np.int32), lengths)),
                     pa.array(np.repeat(np.array(scant, bool), lengths))], ["key", "set_id", "size", "least", "scant"])
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and set, the distinct ones whose key another set
    has too. The last row waits for the next batch, so memory does not grow
    with the number of sets that share a key."""
    held: pa.RecordBatch | None = None  # the last row, not yet written
    before: int | None = None  # key of the row written before it
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        key, ids = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        fresh = np.ones(len(key), dtype=bool)
        fresh[:-1] = (key[1:] != key[:-1]) | (ids[1:] != ids[:-1])
        batch = batch.filter(pa.array(fresh))
        key = key[fresh]
        same = np.zeros(len(key) + 1, dtype=bool)  # row i has the key of row i - 1
        same[1:-1] = key[1:] == key[:-1]
        same[0] = before is not None and int(key[0]) == before
        keep = same[:-1] | same[1:]
        keep[-1] = False
        held = batch.slice(len(key) - 1)
        before = int(key[-2]) if len(key) > 1 else before
        yield batch.filter(pa.array(keep))
    if held is not None and before == held.column(0)[0].as_py():
        yield held


def _bitmap(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size holding the low bits of all ``set_id``: what it
    lacks is surely not among them. At most 2 MB, whatever the input."""
    place = F.col("set_id").bitwiseAND((1 << MEMBER_BITS) - 1)
    rows = (ids.groupBy(F.shiftright(place, 6).cast("int").alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(set_id & 63 as int))")).alias("bits")).toPandas())
    bits = np.zeros(1 << (MEMBER_BITS - 6), dtype=np.int64)
    bits[rows["word"].to_numpy(dtype=np.int64)] = rows["bits"].to_numpy(dtype=np.int64)
    return bits


def _chosen_sets(width: int, bits: np.ndarray):
    """The shingles of every set that the bitmap may hold, six bytes each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids, values = [], []
            for _, shingles in _sets(batch.column(0), width):
                set_id = _set_id(shingles) if len(shingles) else 0
                low = set_id & ((1 << MEMBER_BITS) - 1)
                if len(shingles) and (int(bits[low >> 6]) >> (low & 63)) & 1 and set_id not in seen:
                    if len(seen) < 1 << 20:
                        seen.add(set_id)
                    ids.append(set_id)
                    values.append(np.ascontiguousarray((shingles << np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(values, pa.binary())], ["set_id", "shingles"])
    return run


COMPARED = "a long, b long, linked boolean, lead_size long, size long, kept long, added array<long>, missing array<long>"


def _compared(threshold: float):
    """For each pair (a, b) with both sets' shingles: whether they link, the
    sizes of a and b, how many shingles b has from a and which others. If most
    of b is from a, also which ones of a it lacks."""
    share = round(threshold * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, counts, added, missing = [], [], [], []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = _unpack(x.as_py()), _unpack(y.as_py())
                more = np.setdiff1d(y, x, assume_unique=True)
                both = len(y) - len(more)
                linked.append(100 * both >= share * (len(x) + len(more)))
                counts.append((len(x), len(y), both))
                added.append(more.view(np.int64))
                close = 100 * both >= share * len(y)
                missing.append((np.setdiff1d(x, y, assume_unique=True) if close else x[:0]).view(np.int64))
            numbers = np.array(counts, dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(linked, pa.bool_()), *[pa.array(c) for c in numbers.T],
                 pa.array(added, pa.list_(pa.int64())), pa.array(missing, pa.list_(pa.int64()))],
                ["a", "b", "linked", "lead_size", "size", "kept", "added", "missing"])
    return run


def _unpack(value: bytes) -> np.ndarray:
    wide = np.zeros((len(value) // 6, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(value, dtype=np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).ravel()


def _sets_of(ids: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The shingles of the sets named by ``ids`` (and of a few others)."""
    return (texts.mapInArrow(_chosen_sets(width, _bitmap(ids)), "set_id long, shingles binary")
            .groupBy("set_id").agg(F.min("shingles").alias("shingles")))


def _members(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("set_id"))


def _compare(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Compare the candidate pairs (a, b) of set ids, see :func:`_compared`."""
    return (pairs.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .select("a", "b", "of_a", "of_b").mapInArrow(_compared(threshold), COMPARED))


def _counter(shingles: np.ndarray) -> np.ndarray:
    """Where shingles of six bytes are counted."""
    return (mix(shingles) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many sets of a task have a shingle, by counter: the parts with any."""
    held = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for batch in batches:
        for value in batch.column(0):
            np.add.at(held, _counter(_unpack(value.as_py())), 1)
    parts = held.reshape(-1, 1 << PART_BITS)
    for part in np.flatnonzero(parts.any(axis=1)).tolist():
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([parts[part].tobytes()], pa.binary())], ["part", "held"])


def _add_up(rows: pa.Table) -> pa.Table:
    """The sum of one part's counts, as powers of two: 2 stands for 2 and 3."""
    total = np.zeros(1 << PART_BITS, dtype=np.int64)
    for held in rows.column("held"):
        total += np.frombuffer(held.as_py(), dtype=np.int64)
    power = np.frexp(total.astype(np.float64))[1].astype(np.uint8)
    return pa.table({"part": rows.column("part")[:1], "power": pa.array([power.tobytes()], pa.binary())})


def _frequencies(sets: DataFrame) -> np.ndarray:
    """How frequent shingles are in the sets, by counter: 0 for none, 1 for one
    and one more for each doubling. 4 MB, whatever the input."""
    counted = sets.select("shingles").mapInArrow(_count_shingles, "part int, held binary")
    powers = np.zeros((1 << COUNTER_BITS - PART_BITS, 1 << PART_BITS), dtype=np.uint8)
    for part, power in counted.groupBy("part").applyInArrow(_add_up, "part int, power binary").collect():
        powers[part] = np.frombuffer(power, dtype=np.uint8)
    return powers.ravel()


def _rare_shingles(powers: np.ndarray, threshold: float):
    """Of the shingles that other sets may have too, each set's rarest. Of those
    that linked sets share, the rarest has the others before it in both, and
    they are at least ``threshold`` of either set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.zeros(0, dtype=np.uint64)]
            for value in batch.column(1):
                shingles = _unpack(value.as_py())
                power = powers[_counter(shingles)]
                common = shingles[power > 1]
                order = np.lexsort((common, -power[power > 1].astype(np.int64)))
                kept.append(common[order[max(0, int(np.ceil(threshold * len(shingles) - 1e-6)) - 1) :]])
            row = np.repeat(np.arange(batch.num_rows), [len(x) for x in kept[1:]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(kept).view(np.int64)), batch.column(0).take(pa.array(row))], ["key", "set_id"])
    return run


def _spare(size: Column, threshold: float) -> Column:
    """Keys that a set can leave out and still share one with any it links with."""
    return F.floor(F.ceil(size * threshold - 1e-9) / SHINGLES_PER_SPARE)


def _without_frequent(rows: DataFrame, threshold: float) -> DataFrame:
    """The rows without each set's spare keys, those that most sets have."""
    held = rows.groupBy("key").agg(F.count("*").alias("held"))
    order = Window.partitionBy("set_id", "least").orderBy(F.desc("held"), "key")
    return (rows.join(held, "key").withColumn("place", F.row_number().over(order))
            .where(F.col("place") > _spare(F.col("size"), threshold)).drop("held", "place"))


def _enough(rows: DataFrame, threshold: float, left_out: Column) -> DataFrame:
    """Pairs (a, b) from one row per shared key, with the number they share,
    if their sizes allow a link and it would leave no fewer shared keys, of
    which ``left_out`` may be missing."""
    most = F.floor((F.col("size_a") + F.col("size_b")) * ((1 - threshold) / (1 + threshold)) + 1e-9)
    return (rows.where(F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b") - 1e-9)
            .groupBy("a", "b", "size_a", "size_b", "least_a", "least_b").agg(F.count("*").alias("common"))
            .where(F.col("common") >= F.least("least_a", "least_b") - most - left_out))


def _representatives(led: DataFrame) -> DataFrame:
    """For each set b, of the leading sets a that it shares ``common`` keys
    with, the closest and, among those nearly as close, the one that leads most
    sets (``hub``), so that a large group has one hub."""
    closest = led.groupBy("b").agg(F.max("common").alias("best"), F.max_by("a", F.struct("common", "a")).alias("closest"))
    fans = led.groupBy("a").agg(F.count("*").alias("fans"))
    return (led.join(closest, "b").where(F.col("common") >= 0.6 * F.col("best")).join(fans, "a")
            .groupBy("b", "closest").agg(F.max_by("a", F.struct("fans", "a")).alias("hub")))


def _sides(rows: DataFrame, *columns: str) -> list[DataFrame]:
    """The rows twice, for a join with themselves on the first column."""
    return [rows.select(columns[0], *[F.col(c).alias(f"{c}_{side}") for c in columns[1:]]) for side in "ab"]


def _with_own(rows: DataFrame) -> DataFrame:
    """Mark under each key the sets compared with its most frequent
    representative, and that one: ``own``. They need not meet each other."""
    most = (rows.where("rep is not null").groupBy("key", "rep").agg(F.count("*").alias("n"))
            .groupBy("key").agg(F.max_by("rep", F.struct("n", "rep")).alias("top")))
    return (rows.join(most, "key", "left")
            .withColumn("own", F.coalesce((F.col("set_id") == F.col("top")) | (F.col("rep") == F.col("top")), F.lit(False))).drop("top"))


def _busy_keys(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("key").agg((F.count("*") * F.count_if(~F.col("own"))).alias("met"))
            .where(F.col("met") > BUSY_KEY).select("key"))


def _met(rows: DataFrame, threshold: float) -> DataFrame:
    """One row for each key that two sets (a, b) of different labels share, if
    their sizes allow a link and they were compared neither with each other
    nor with the same representative."""
    one, two = _sides(rows, "key", "set_id", "size", "least", "label", "rep", "own")
    known = F.coalesce(F.expr("rep_a = rep_b"), F.lit(False)) | F.coalesce(F.expr("rep_a = set_id_b"), F.lit(False)) | F.coalesce(F.expr("rep_b = set_id_a"), F.lit(False))
    met = (one.where("not own_a").join(two, "key").where("label_a <> label_b and (own_b or label_a < label_b)").where(~known)
           .where(F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b") - 1e-9))
    side = [F.struct(F.col(f"set_id_{s}").alias("id"), F.col(f"size_{s}").alias("size"), F.col(f"least_{s}").alias("least")) for s in "ab"]
    met = met.select(F.least(*side).alias("x"), F.greatest(*side).alias("y"))
    return met.select(F.col("x.id").alias("a"), F.col("x.size").alias("size_a"), F.col("x.least").alias("least_a"),
                      F.col("y.id").alias("b"), F.col("y.size").alias("size_b"), F.col("y.least").alias("least_b"))


def _pairs_by_key(rows: DataFrame, threshold: float) -> DataFrame:
    """Pairs of sets with different labels under the same key that could link."""
    return _enough(_met(rows, threshold), threshold, _spare(F.greatest("size_a", "size_b"), threshold)).select("a", "b")


def _rarest(busy: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The rarest shingles (key, set_id) of the ``busy`` sets."""
    chosen = sets.join(busy.select("set_id"), "set_id", "left_semi").select("set_id", "shingles")
    return chosen.mapInArrow(_rare_shingles(_frequencies(chosen), threshold), "key long, set_id long")


def _pairs_by_shingle(busy: DataFrame, rarest: DataFrame, threshold: float) -> DataFrame:
    """Pairs of the ``busy`` sets (set_id, size, label, rep) that share one of
    the rarest shingles of both."""
    rows = rarest.join(busy, "set_id").withColumn("least", F.lit(0))
    mixed = rows.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("key")
    return _met(_with_own(rows.join(mixed, "key")), threshold).select("a", "b").distinct()


def _pairs_of_scant(rows: DataFrame, threshold: float) -> DataFrame:
    """Pairs in which a set has too few keys for others to leave any out. Fewer
    than one set in a million is so, and only these meet all under their keys."""
    one, two = _sides(rows, "key", "set_id", "size", "least", "label", "scant")
    met = one.where("scant_a").join(two, "key").where("label_a <> label_b and (not scant_b or label_a < label_b)")
    return (_enough(met.withColumnsRenamed({"set_id_a": "a", "set_id_b": "b"}), threshold, F.lit(0))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))


def _labelled(near: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """Sets compared with their representative, with their labels and whether
    most of them is from it (``close``)."""
    return (near.join(labels, near.b == labels.node, "left")
            .select(F.col("a").alias("rep"), F.col("b").alias("set_id"), "linked", "lead_size", "size", "kept", "added", "missing",
                    F.coalesce("component", "b").alias("label"),
                    (100 * F.col("kept") >= round(threshold * 100) * F.col("size")).alias("close")))


def _late_additions(compared: DataFrame, threshold: float) -> DataFrame:
    """Shingles that a set has beside its representative's, without the commonest
    ones, up to the number that it shares with any set it links with. Of those
    that linked sets share, the rarest has the others before it in both."""
    rows = compared.select(F.explode("added").alias("shingle"), "rep", "set_id", "size", "kept", "label", "close").withColumn("key", F.xxhash64("rep", "shingle"))
    mixed = (rows.groupBy("key").agg(F.count("*").alias("held"), F.min("label").alias("low"), F.max("label").alias("high"), F.min("close").alias("all_close"))
             .where("low <> high and not all_close").select("key", "held"))
    placed = rows.join(mixed, "key").withColumn("place", F.row_number().over(Window.partitionBy("set_id").orderBy(F.desc("held"), "key")))
    return placed.where(F.col("place") >= threshold * F.col("size") - F.col("kept") - 1e-6)


def _pairs_by_addition(compared: DataFrame, threshold: float) -> DataFrame:
    """Pairs of sets with different labels and the same representative, not both
    close to it, that may share enough shingles it lacks for a link."""
    one, two = _sides(_late_additions(compared, threshold), "key", "set_id", "size", "kept", "label", "close", "place")
    more = (F.col("size_a") + F.col("size_b")) * (threshold / (1 + threshold)) - F.least("kept_a", "kept_b") - 1e-6
    return (one.where("not close_a").join(two, "key").where("label_a <> label_b and (close_b or label_a < label_b)")
            .where(F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b") - 1e-9)
            .where(F.least("place_a", "place_b") >= more)
            .select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct())


def _links_by_difference(compared: DataFrame, threshold: float) -> DataFrame:
    """Links between sets with different labels that are close to the same
    representative, found and settled by their differences from it."""
    part = (1 - threshold) / (1 + threshold)
    close = compared.where("close").withColumn("apart", F.size("added") + F.size("missing"))
    rows = (close.select(F.explode(F.concat("added", "missing")).alias("shingle"), "rep", "set_id", "linked", "lead_size", "size", "apart", "label")
            .withColumn("key", F.xxhash64("rep", "shingle")))
    mixed = (rows.groupBy("key").agg(F.count("*").alias("held"), F.min("label").alias("low"), F.max("label").alias("high"), F.min("linked").alias("all_linked"))
             .where("low <> high and not all_linked").select("key", "held"))
    placed = rows.join(mixed, "key").withColumn("place", F.row_number().over(Window.partitionBy("set_id").orderBy(F.desc("held"), "key")))
    one, two = _sides(placed, "key", "set_id", "size", "apart", "label", "linked", "place", "lead_size")
    # of the differences that two sets share, the rarest has the others behind it in both
    overlap = (F.col("apart_a") + F.col("apart_b") - part * (F.col("size_a") + F.col("size_b"))) / 2 - 1e-6
    pairs = (one.where("not linked_a")
             .join(two.where(F.col("place_b") >= (F.col("apart_b") + part * (F.col("lead_size_b") - F.col("size_b"))) / 2 - 1e-6), "key")
             .where("label_a <> label_b").where(F.least("place_a", "place_b") >= overlap)
             .select(F.least("set_id_a", "set_id_b").alias("a"), F.greatest("set_id_a", "set_id_b").alias("b")).distinct())
    one, two = (close.select(F.col("set_id").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("size", "apart", "added", "missing")]) for s in "ab")
    shared = F.size(F.array_intersect("added_a", "added_b")) + F.size(F.array_intersect("missing_a", "missing_b"))
    total = F.col("size_a") + F.col("size_b")
    both = (total - F.col("apart_a") - F.col("apart_b") + 2 * shared) / 2
    return pairs.join(one, "a").join(two, "b").where(100 * both >= round(threshold * 100) * (total - both)).select("a", "b")


def shingle_groups(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group documents connected by shingle similarity of ``threshold`` or more.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns, per
    input row, doc_id, n_shingles (distinct shingles), set_id (equal for equal
    sets, null for an empty one), group_id (of the connected sets) and
    component_id, the smallest doc_id of the group. A text with fewer words
    than ``width`` has its word sequence as its only shingle. Null, empty and
    blank texts have no shingles and are alone in their group. Repeated rows
    are copies of each other. A row without doc_id can connect others, and has
    a null component_id only if no member of its group has an id.
    """
    texts = docs.select("text")
    with Scratch(docs.sparkSession) as scratch:
        described = scratch.save(docs.select("doc_id", "text").mapInArrow(
            _describe(width), "doc_id long, n_shingles long, set_id long"))
        columns = "key long, set_id long, size int, least int, scant boolean"
        shared = scratch.save(texts.mapInArrow(_keys(width, threshold), columns)
                              .repartition("key").sortWithinPartitions("key", "set_id", "least").mapInArrow(_shared, columns))
        typical = shared.groupBy("set_id", "least").agg((F.count("*") / F.col("least")).alias("part"))
        lead = (shared.join(typical, ["set_id", "least"]).groupBy("key")
                .agg(F.max(F.struct("part", "set_id", "size", "least")).alias("lead")))
        led = (shared.join(lead, "key").where("set_id <> lead.set_id")
               .where(F.least("size", "lead.size") >= threshold * F.greatest("size", "lead.size") - 1e-9)
               .groupBy(F.col("lead.set_id").alias("a"), F.col("set_id").alias("b"), "least").agg(F.count("*").alias("common"))
               .where(F.col("common") >= LED_SHARE * F.col("least")).select("a", "b", "common"))
        chosen = scratch.save(_representatives(scratch.save(led)))
        near = chosen.select(F.explode(F.array_distinct(F.array("closest", "hub"))).alias("a"), "b")
        near = scratch.save(_compare(near, _sets_of(_members(near), texts, width), threshold))
        links = near.where("linked").select("a", "b")
        groups = scratch.save(connected_components(links))
        labelled = (shared.join(groups, shared.set_id == groups.node, "left")
                    .select("key", "set_id", "size", "least", "scant", F.coalesce("component", "set_id").alias("label")))
        mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
        near = near.join(chosen.select(F.col("hub").alias("a"), "b"), ["a", "b"])
        met = near.select(F.col("b").alias("set_id"), F.col("a").alias("rep"))
        left = scratch.save(labelled.join(mixed, "key").drop("low", "high"))
        fewer = scratch.save(_with_own(_without_frequent(left, threshold).join(met, "set_id", "left")))
        busy_keys = scratch.save(_busy_keys(fewer))
        busy = scratch.save(fewer.join(busy_keys, "key", "left_semi").select("set_id", "size", "label", "rep").distinct())
        compared = _labelled(near, groups, threshold)
        pairs = scratch.save(_pairs_by_key(fewer.join(busy_keys, "key", "left_anti"), threshold)
                             .union(_pairs_of_scant(left, threshold)).union(_pairs_by_addition(compared, threshold)))
        sets = scratch.save(_sets_of(_members(pairs).union(busy.select("set_id")), texts, width))
        rarest = scratch.save(_rarest(busy, sets, threshold))
        pairs = scratch.save(pairs.union(_pairs_by_shingle(busy, rarest, threshold)).distinct())
        more = scratch.save(_compare(pairs, sets, threshold).where("linked").select("a", "b")
                            .union(_links_by_difference(compared, threshold)))
        groups = connected_components(links.union(more))
        joined = (described.join(groups, described.set_id == groups.node, "left")
                  .select("doc_id", "n_shingles", "set_id", F.coalesce("component", "set_id").alias("group_id")))
        smallest = joined.where("group_id is not null").groupBy("group_id").agg(F.min("doc_id").alias("smallest"))
        return checkpointed(joined.join(smallest, "group_id", "left")
                            .select("doc_id", "n_shingles", "set_id", "group_id",
                                    F.when(F.col("group_id").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")))
