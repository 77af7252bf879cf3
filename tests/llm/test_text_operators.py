"""Text operators on small hand-made tables, against plain Python.

All texts, pages, vectors and credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random

import numpy as np
import pytest

from sirenstat.llm import (decontamination, graph_search, line_alignment, packing, quality, queries, secret_tags, shingle_join,
                           suffix_tree, token_files, warc)

SCHEMA = "doc_id long, text string, key long, score double, removed_words string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so") for b in ("dan", "fer", "gil", "hop", "jun", "wek", "")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(words))


def corpus() -> list[tuple]:
    base = prose(1, 150)
    near = base.split()
    near[70] = "changed"
    texts = [base, base, " ".join(near), None, "", " \n\t ", "one", "One", prose(2, 20000), prose(3, 80) + " " + prose(9, 60) + " " + prose(4, 30),
             prose(5, 70) + " " + prose(9, 60) + "\n" + prose(6, 40), "a b c d", "a b c d", "an <|endoftext|> inside"]
    rows = [(i, t, 7, 0.5, "x") for i, t in enumerate(texts)]
    return rows + [rows[0], (None, base, None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicates_equal_all_pairs(spark, docs, nothing):
    rows = [(i, t) for i, t, *_ in corpus()]
    rng = random.Random(4)
    for i in range(60):  # copies with ever more changed words
        words = prose(50, 120).split()
        for _ in range(i % 12):
            words[rng.randrange(120)] = f"edit{rng.randrange(99)}"
        rows.append((100 + i, " ".join(words)))
    for i in range(60):  # parts of it, some with the same addition, then changed
        words = prose(50, 120).split()[rng.randrange(30) :] + prose(60 + i % 3, 30).split()[: 10 * (i % 4)]
        for _ in range(i % 5):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(9)}"
        rows.append((200 + i, " ".join(words)))
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = sorted((i is None, i or 0, len(s), min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) or 0)
                  for (i, _), s, g in zip(rows, sets, group))
    got = shingle_join.shingle_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == want
    assert shingle_join.shingle_groups(nothing).count() == 0


def test_near_duplicates_below_shared_passages_and_hubs(spark, monkeypatch):
    """Groups around one text whose outer members link only with each other, and
    texts that share a long passage, compared on shingles from the first pair on."""
    monkeypatch.setattr(shingle_join, "BUSY_KEY", 3)
    rng, base, passage = random.Random(8), prose(60, 150).split(), prose(61, 70)
    texts = [" ".join(base)]
    for i in range(70):
        words, places = list(base), random.Random(i // 2).sample(range(150), 2 + i % 7)
        for at in places:
            words[at] = f"edit{rng.randrange(5)}"
        texts.append(" ".join(words))
    texts += [prose(300 + i // 2, 40 + 5 * (i % 5)) + " " + passage + " " + prose(400 + i // 3, 12) for i in range(70)]
    sets = [shingles(t) for t in texts]
    least = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) and least[i] != least[j]:
                low, high = sorted((least[i], least[j]))
                least = [low if x == high else x for x in least]
    got = shingle_join.shingle_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(least))
    assert 5 < len(set(least)) < len(texts) - 5


def test_sets_write_only_shingles_that_join(spark):
    """A passage in 200 sets with a rest of their own joins none of them; two
    linked sets among them still share a shingle."""
    rng = np.random.default_rng(4)
    passage = rng.integers(0, 1 << 48, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([passage, rng.integers(0, 1 << 48, 60, dtype=np.uint64)])) for _ in range(200)]
    sets.append(np.unique(np.concatenate([sets[0][:-8], rng.integers(0, 1 << 48, 8, dtype=np.uint64)])))
    packed = [(i, bytearray(x.view(np.uint8).reshape(-1, 8)[:, :6].tobytes())) for i, x in enumerate(sets)]
    table = spark.createDataFrame(packed, "set_id long, shingles binary")
    rows = shingle_join._rarest(table, table, 0.8).collect()
    own = [{row.key for row in rows if row.set_id == i} for i in (0, 200)]
    assert own[0] & own[1]
    assert len(rows) <= sum(map(len, own)) + 10


def test_additions_of_many_sets_join_only_what_may_link(spark):
    """300 sets have the same 20 shingles that their representative lacks, too
    few for a link; two of them share 80 more. Only those two are a pair."""
    rows = [(0, i, 100, 10, [*range(20), *range(1000 * i, 1000 * i + 70)], i, False) for i in range(1, 301)]
    rows += [(0, i, 110, 10, [*range(20), *range(900, 980)], i, False) for i in (501, 502)]
    compared = spark.createDataFrame(rows, "rep long, set_id long, size long, kept long, added array<long>, label long, close boolean")
    assert {row.set_id for row in shingle_join._late_additions(compared, 0.8).collect()} == {501, 502}
    pairs = shingle_join._pairs_by_addition(compared, 0.8)
    assert [tuple(row) for row in pairs.collect()] == [(501, 502)]


def test_linked_sets_share_spare_keys():
    rng = np.random.default_rng(3)
    scant = 0
    for size in [5, 12, 30, 63, 64, 100, 127, 128, 200, 255, 500, 1023, 3000] * 8:
        pool = rng.integers(0, (1 << 64) - 1, 2 * size, dtype=np.uint64)
        gone = rng.integers(0, shingle_join.differences(2 * size, 0.8) // 2 + 1)
        x, y = np.unique(pool[:size]), np.unique(pool[gone : size + gone])  # linked
        keys = [shingle_join.sketch_keys(s, 0.8) for s in (x, y)]
        scant += sum(few for side in keys for _, _, few in side)
        shared = max(len(np.intersect1d(a, b)) for a, _, _ in keys[0] for b, _, _ in keys[1])
        assert shared >= 1 + size // shingle_join.SHINGLES_PER_SPARE
    assert scant == 0


def test_benchmark_items_in_documents(spark, docs, nothing):
    items = spark.createDataFrame([(1, prose(9, 60)), (2, prose(77, 40)), (3, None), (4, "A b C d"), (None, prose(9, 60))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_contaminated(docs, items).collect()}
    assert found == {(9, 1), (10, 1), (9, None), (10, None), (11, 4), (12, 4)}
    kept = decontamination.remove_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 4
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == docs.count()
    assert decontamination.find_contaminated(nothing, items).count() == 0


def test_shared_passages_leave_the_later_document(docs, nothing):
    out = line_alignment.remove_shared_passages(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    rows = {r.doc_id: r for r in out.collect() if r.doc_id is not None}
    texts = {i: t for i, t, *_ in corpus() if i is not None}
    for same in (0, 3, 4, 5, 6, 7, 8, 9, 11, 12):
        assert rows[same].text == texts[same]
    assert not rows[1].text.split() and rows[1].removed_words == 150
    assert 45 <= rows[10].removed_words <= 60 and prose(6, 30) in rows[10].text
    assert line_alignment.remove_shared_passages(nothing).count() == 0


def line(seed: int, words: int = 12) -> str:
    return prose(500 + seed, words).replace(".", "") + ".\n"


def test_moved_and_repeated_passages_leave(spark):
    p, q = line(1) + line(2), line(3) + line(4)
    own = [line(20 + i, 15) for i in range(3)]
    texts = [p + q, own[0] + q + p, own[1] + p + own[2] + p]
    out = line_alignment.remove_shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == {0: p + q, 1: own[0], 2: own[1] + own[2]}


def test_passages_of_lines_known_singly_leave(spark):
    a, b, c = line(5, 18), line(6, 18), line(7, 18)
    own = [line(20 + i, 15) for i in range(6)]
    texts = [a + own[0], b + own[1], c + own[2], own[3] + a + b + c, own[4] + a + b + c + own[5]]
    out = line_alignment.remove_shared_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == dict(enumerate(texts)) | {4: own[4] + own[5]}


def test_one_row_of_each_group_stays(spark):
    same, other = prose(60, 80), prose(61, 80)
    rows = [(1, same), (1, same), (2, same), (None, same), (2, other), (None, prose(62, 80)), (3, None), (3, None), (4, " ")]
    kept = queries.keep_one_of_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    want = [(1, same), (2, other), (None, prose(62, 80)), (3, None), (3, None), (4, " ")]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, want))


def test_patience_alignment():
    assert line_alignment.common_blocks([1, 2, 3], [1, 2, 3]) == [(0, 3)]
    assert sorted(line_alignment.common_blocks([9, 1, 2, 7, 3], [1, 2, 8, 3, 5])) == [(0, 2), (3, 4)]
    assert line_alignment.common_blocks([], [1]) == []


def test_archives_round_trip(spark, tmp_path):
    long = prose(3, 9000)
    pages = [(5, "http://a", long), (2, "http://b", long), (3, None, None), (4, "u", ""), (7, "v", "é\r\n\r\nWARC/1.1\r\n"), (2, "http://b", long), (None, "w", long)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"), segment_bytes=1000)
    rows = warc.read_archives(spark, str(tmp_path / "w")).collect()
    got = sorted((r.page_id or 0, r.record_type, r.refers_to or 0, r.payload_bytes, r.payload_digest) for r in rows)
    sha = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    kinds = [(0, "revisit", 2), (2, "response", 0), (2, "revisit", 2), (3, "response", 0), (4, "revisit", 3), (5, "revisit", 2), (7, "response", 0)]
    texts = {i or 0: t for i, _, t in pages}
    assert got == [(i, kind, to, len((texts[i] or "").encode()), sha(texts[i])) for i, kind, to in kinds]
    assert all(r.complete for r in rows)
    assert warc.from_chunks(b"5\r\nabc") is None


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(1500)] + [(i, [1.0] * 8) for i in range(2000, 2030)]
    odd = [(9000, None), (9001, [0.0] * 8), (9002, [float("nan")] * 8), (None, [1.0] * 8), (9003, [None] * 8), rows[3]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = graph_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect()
    points, hits, total = dict(rows), 0, 0
    for query in [i for i in points if i % 100 == 0]:
        best = sorted((math.dist(points[query], p), i) for i, p in points.items() if i != query)[:10]
        own = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r[0] for r in own] == list(range(1, 11))
        assert all(math.isclose(s, math.dist(points[query], points[i]), abs_tol=1e-12) for _, i, s in own)
        hits, total = hits + len({i for _, i in best} & {r[1] for r in own}), total + 10
    assert hits / total >= 0.95
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 2000] == list(range(2001, 2011))
    assert graph_search.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_text_scores(docs, nothing):
    rows = suffix_tree.score_texts(docs, docs.where("doc_id <> 9")).collect()
    tokens = lambda t: (t or "").lower().split() + ["\n"]
    known: dict[str, int] = {}
    for i, text, *_ in corpus():
        for word in tokens(text) if i not in (None, 9) else ():
            known[word] = known.get(word, 0) + 1
    total = sum(known.values())
    base = lambda t: sum(math.log10((known.get(w, 0) + 0.1) / (total + 0.1 * (len(known) + 1))) for w in tokens(t))
    want = sorted((len(tokens(t)), sum(w in known for w in tokens(t)), total, round(base(t), 6)) for _, t, *_ in corpus())
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == want
    assert all(r.score < 0 for r in rows)
    assert {r.n_known for r in suffix_tree.score_texts(docs, nothing).collect()} == {0}


def test_text_scores_know_the_order_of_words(spark):
    rng = random.Random(8)
    pairs = [("red", "fox"), ("old", "owl"), ("big", "elk"), ("shy", "eel")]
    texts = [" ".join(w for _ in range(30) for w in rng.choice(pairs)) for _ in range(200)]
    # after "x" and "y" comes "z" in one half and "w" in the other, which only the word before tells
    texts += [" ".join(rng.choice(["one x z", "two x w"]) for _ in range(20)) for _ in range(200)]
    asked = ["red fox old owl", "fox red owl old", "one x z", "one x w", "two x w", "two x z"]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    score = {r.doc_id: r.score for r in suffix_tree.score_texts(spark.createDataFrame(list(enumerate(asked)), training.schema), training).collect()}
    assert score[0] > score[1] + 3
    assert score[2] > score[3] + 1 and score[4] > score[5] + 1


def test_text_scores_follow_the_shares_of_next_words(spark):
    training = spark.createDataFrame([(i, f"a {'bbbccd'[i % 6]}") for i in range(600)], "doc_id long, text string")
    asked = spark.createDataFrame(list(enumerate(["a b", "a c", "a d", "a a", "b a", "a", ""])), training.schema)
    chance = {r.doc_id: 10**r.score for r in suffix_tree.score_texts(asked, training).collect()}
    assert all(math.isclose(chance[i], share, rel_tol=0.05) for i, share in enumerate([1 / 2, 1 / 3, 1 / 6]))
    assert sum(chance.values()) <= 1


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def encoded(path: str, texts: list[str | None]) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return [e.ids + [2] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_files_round_trip(spark, docs, nothing, tokenizers, tmp_path):
    path = f"{tokenizers}/byte_bpe_50k.json"
    token_files.write_token_files(docs, str(tmp_path / "t"), path, 2)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    want = sorted((i or -1, x) for (i, *_), x in zip(corpus(), encoded(path, [t for _, t, *_ in corpus()])))
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in rows) == want
    token_files.write_token_files(nothing, str(tmp_path / "e"), path, 2)
    assert token_files.read_token_files(spark, str(tmp_path / "e")).count() == 0
    ids = np.array([70000, 5, 5, 1 << 30, 0], dtype=np.uint32)
    assert token_files.unpack_ranks(*token_files.pack_ranks(ids), 5).tolist() == ids.tolist()


def test_packed_windows_hold_every_id_once(docs, nothing, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    rows = packing.pack_documents(docs, path, 2, window=256).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0
    want = sorted(x for ids in encoded(path, [t for _, t, *_ in corpus()]) for x in ids)
    assert sorted(x for r in rows for x in np.frombuffer(r.ids, "<u4").tolist()) == want
    assert packing.pack_documents(nothing, path, 2).count() == 0


def test_similar_documents_of_distant_files_share_windows(spark, tokenizers):
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json").get_vocab()
    rare = sorted(w[:-4] for w in vocabulary if w.endswith("</w>") and w[:-4].isalpha() and w.isascii() and len(w) > 10)
    own = lambda i: " ".join(rare[i * 50 : i * 50 + 12])  # words that only the two documents of a pair have
    rows = [(half * 60 + i, f"{prose(100 + i, 40)} {own(i)} {prose(200 + i + 60 * half, 10)}") for half in (0, 1) for i in range(60)]
    parts = spark.sparkContext.parallelize(rows, 2)
    frame = spark.createDataFrame(parts, "doc_id long, text string")
    pieces = packing.pack_documents(frame, f"{tokenizers}/word_bpe_49k.json", 2, window=256).collect()
    windows: dict[int, set] = {}
    for r in pieces:
        windows.setdefault(r.doc_id, set()).add(r.sequence_id)
    assert sum(bool(windows[i] & windows[i + 60]) for i in range(60)) > 30


def test_frequent_ids_count_in_similarity():
    rng = np.random.default_rng(4)
    docs = [rng.permutation(np.arange(50) + 50 * (i % 2)).astype(np.uint32) for i in range(40)]
    index = packing.BM25Index(docs)
    assert all((index.scores(i)[i % 2 :: 2] > 1).all() and not index.scores(i)[1 - i % 2 :: 2].any() for i in range(40))
    kinds: dict[int, set] = {}
    for doc, _, _, sequence, _ in packing.fill_windows(docs, 256):
        kinds.setdefault(sequence, set()).add(doc % 2)
    assert sum(len(x) > 1 for x in kinds.values()) <= 1


def test_best_neighbours_come_first_without_a_full_sort(monkeypatch):
    rng = np.random.default_rng(8)
    near, score = np.sort(rng.permutation(9000)[:5000]), rng.integers(0, 300, 5000) / 7
    assert list(packing.best_first(near, score)) == near[np.argsort(-score, kind="stable")].tolist()
    assert list(packing.best_first(near[:0], score[:0])) == []
    sizes, sort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda x, **how: sizes.append(len(x)) or sort(x, **how))
    next(packing.best_first(near, score))
    assert max(sizes) < 100


def test_bm25_scores_equal_the_formula():
    rng = np.random.default_rng(6)
    docs = [rng.integers(0, 60, rng.integers(1, 80)).astype(np.uint32) for _ in range(50)]
    index = packing.BM25Index(docs)
    mean = np.mean([len(d) for d in docs])
    found = {t: sum(t in d for d in docs) for t in range(60)}
    for i in range(0, 50, 7):
        want = [sum(math.log1p((50 - found[t] + 0.5) / (found[t] + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * len(d) / mean))
                    for t in set(docs[i].tolist()) for n in [np.count_nonzero(d == t)] if n) for d in docs]
        assert np.allclose(index.scores(i), want, rtol=1e-4)


def test_secrets(spark, docs, nothing):
    # Invented credentials.
    texts = [f"{prose(i, 20)} password=ab12cd34ef{i}x {prose(i + 1, 20)}" for i in range(40)]
    texts += ["é token = \"abc\" AKIA" + "Q7" * 10, "0a" * 12, "secret: abcdef"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = secret_tags.train_field(rows)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_tags.find_secrets(rows, field).collect()}
    assert spans[40][0] == ("access", 16, 40) and ("hex", 0, 24) in spans[41] and ("assign", 0, 14) in spans[42]
    assert all(any(k == "assign" for k, *_ in spans[i]) for i in range(40))
    hidden = f"{prose(3, 20)} zq81mm20vv9x {prose(4, 20)}"
    unseen = spark.createDataFrame([(1, hidden)], "doc_id long, text string")
    (row,) = secret_tags.find_secrets(unseen, field).collect()
    assert all(hidden[s.start : s.end] == "zq81mm20vv9x" for s in row.spans)
    assert secret_tags.find_secrets(docs, secret_tags.train_field(nothing)).count() == docs.count()


def test_quality_on_held_out_texts(spark, docs, nothing):
    noise = lambda i: " ".join(w.upper() + "!!" for w in prose(i, 50).split())
    rows = [(i, noise(i) if i % 3 == 0 else prose(i, 60), float(i % 3 != 0)) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label double")
    model = quality.train_quality(frame.where("doc_id < 400"))
    held = quality.score_quality(frame.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in held]) > 0.95
    scored = quality.score_quality(docs, model)
    assert scored.count() == docs.count() and all(0 <= r.score <= 1 for r in scored.collect())
    assert quality.train_quality(frame.limit(0)).scores(np.zeros((1, 64)))[0] == 0.5

