"""Fingerprint groups, token alignment and conversation trees on small tables,
against plain Python. All texts and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from sirenstat.llm import fingerprints, token_alignment, turn_trie
from tests.llm.test_text_operators import corpus, prose

SCHEMA = "doc_id long, text string, fingerprint int, a string, row double"


def simhash(text: str | None) -> int:
    words = (text or "").lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reached(keys: list[int]) -> list[int]:
    """Smallest row connected with each row by keys at most two bits apart."""
    group = list(range(len(keys)))
    for i, a in enumerate(keys):
        for j in range(i):
            if (a ^ keys[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprint_groups_equal_all_pairs(spark):
    texts = [t for _, t, *_ in corpus()]
    rng = random.Random(7)
    for i in range(150):  # copies with few changed words
        words = prose(60, 300).split()
        for _ in range(i % 4):
            words[rng.randrange(300)] = f"edit{rng.randrange(99)}"
        texts.append(" ".join(words))
    rows = [(i, t, 1, "x", 0.5) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in fingerprints.fingerprint_groups(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    keys = [simhash(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{k:016x}" for k in keys]
    assert [found[i].component_id for i in range(len(texts))] == smallest_reached(keys)


def test_fingerprints_without_ids_and_empty_tables(spark):
    rows = [(5, "a b c"), (5, "a b c"), (None, "a b c"), (None, "d e f g"), (7, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in fingerprints.fingerprint_groups(frame).collect()), key=str)
    assert found == [(5, 5), (5, 5), (7, 7), (None, 5), (None, None)]
    assert fingerprints.fingerprint_groups(frame.limit(0)).count() == 0


@pytest.mark.parametrize("flips", [6, 14])
def test_links_at_sparse_and_crowded_anchors(spark, flips):
    """Fingerprints around one centre: few, then more than an anchor may hold."""
    rng = random.Random(flips)
    centre = rng.getrandbits(64)
    bits = rng.sample(range(64), flips)
    prints = sorted({centre ^ sum(1 << b for b in bits if rng.random() < 0.5) for _ in range(400)} | {rng.getrandbits(64) for _ in range(200)})
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(p,) for p in signed], "print long").repartition(3)
    met = (frame.mapInArrow(fingerprints._spread, "anchor long, print long").repartition("anchor").sortWithinPartitions("anchor")
           .mapInArrow(fingerprints._compare, "a long, b long"))
    alone = met.where("b is null").select("a").distinct()
    assert (alone.count() > 0) == (flips == 14)
    links = [(r.a, r.b) for r in met.where("b is not null").union(fingerprints._links_of_crowds(alone)).collect()]
    place = {p: i for i, p in enumerate(signed)}
    group = list(range(len(prints)))
    for a, b in set(links):
        assert (prints[place[a]] ^ prints[place[b]]).bit_count() <= 2
        low, high = sorted((group[place[a]], group[place[b]]))
        group = [low if g == high else g for g in group]
    assert group == smallest_reached(prints)


def brute_alignment(folder: str, texts: dict[int, str | None]) -> dict[int, tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from sirenstat.llm.encoding import byte_letters

    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    value = {letter: byte for byte, letter in byte_letters().items()}
    found, counts = {}, Counter()
    for key, text in texts.items():
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        spelt_a = [bytes(value[c] for c in first.id_to_token(i)) for i in a]
        pieces = [(i, second.id_to_piece(i)) for i in b]
        spelt_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        if not text or not b"".join(spelt_a) == b"".join(spelt_b) == f" {text}".encode():
            found[key] = (0, 0, [])
            continue
        ends_a, ends_b = np.cumsum([len(x) for x in spelt_a]), np.cumsum([len(x) for x in spelt_b])
        cuts = np.intersect1d(ends_a, ends_b)
        groups = [([i for i, e in zip(a, ends_a) if low < e <= high], [i for i, e in zip(b, ends_b) if low < e <= high])
                  for low, high in zip([0, *cuts], cuts)]
        found[key] = (len(a), len(b), groups)
        counts.update({(x, y) for x_ids, y_ids in groups for x in x_ids for y in y_ids})
    best: dict[int, int] = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    result = {}
    for key, (n_a, n_b, groups) in found.items():
        links = [(x, y) for x_ids, y_ids in groups for x in x_ids for y in y_ids]
        shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        result[key] = (n_a, n_b, len(groups), len(links), shown, sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links))
    return result


def test_alignment_equals_common_ends(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "▁", "<s>", "<|endoftext|>", "12", "'s", "!", " ", "日本", "x1", "()", " \n "]
    texts = {i: t for i, (_, t, *_) in enumerate(corpus()) if i != 8}
    texts |= {100 + i: "".join(rng.choice(parts) for _ in range(rng.randrange(12))) for i in range(1500)}
    frame = spark.createDataFrame([(i, t, 1, "x", 0.5) for i, t in texts.items()], SCHEMA).repartition(3)
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    rated = token_alignment.rate_links(token_alignment.align_tokens(frame, *files))
    assert rated.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert {r[0]: tuple(r[1:]) for r in rated.collect()} == brute_alignment(folder, texts)
    assert token_alignment.rate_links(token_alignment.align_tokens(frame.limit(0), *files)).count() == 0


def test_groups_between_common_ends():
    rng = random.Random(5)
    a, b, ends_a, ends_b, want, at = [], [], [], [], [], 0
    for _ in range(300):
        size = rng.randrange(1, 40)
        one, two = (sorted({*rng.sample(range(1, size + 1), rng.randrange(size)), size}) for _ in "ab")
        want += [at + x for x in sorted(set(one) & set(two))]
        a, b, at = a + [at + x for x in one], b + [at + x for x in two], at + size
        ends_a.append(len(a))
        ends_b.append(len(b))
    a, b = np.array(a), np.array(b)
    group_a, group_b = token_alignment.group_ends(a, b, np.array(ends_a), np.array(ends_b))
    assert a[group_a - 1].tolist() == want == b[group_b - 1].tolist()


def tree_of(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    members, children = defaultdict(list), Counter()
    for key in sorted(conversations):
        for d in range(len(conversations[key]) + 1):
            members[tuple(conversations[key][:d])].append(key)
    children.update(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, keys in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += children[path] == 0
            saved[path[:d]] += (len(keys) - 1) * len(path[-1][1]) if path else 0
    return {(keys[0], len(path)): (members[path[:-1]][0] if path else None, len(keys), children[path], leaves[path], saved[path],
                                   hashlib.sha256(",".join(str(k) for k in keys if len(conversations[k]) == len(path)).encode()).hexdigest())
            for path, keys in members.items()}


@pytest.mark.parametrize("shard_turns", [0, 9, 1000])
def test_prefix_trie(spark, shard_turns):
    rng = random.Random(shard_turns)
    talk = {i: [(rng.choice(["user", "bot"]), rng.choice(["hi", "é", ""])) for _ in range(rng.randrange(7))] for i in range(150)}
    talk |= {i: talk[3] for i in range(150, 190)}
    rows = [(i, t if t else None, role or None, text or None, 1) for i, turns in talk.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([*rows, (None, 1, "user", "hi", 1)], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(i,) for i in talk] * 2 + [(None,)], "conv_id long")
    found = turn_trie.prefix_trie(frame.repartition(4), ids, shard_turns).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == tree_of(talk)
    assert len(found) == len(tree_of(talk))
    assert turn_trie.prefix_trie(frame.limit(0)).count() == 0


def test_closing_parentheses():
    rng = np.random.default_rng(2)
    for size in (1, 5, 3000):
        opening, depth = [], 0
        while len(opening) < 2 * size - depth:
            up = depth == 0 or rng.random() < 0.6
            opening.append(up)
            depth += 1 if up else -1
        opening += [False] * depth
        stack, want = [], {}
        for i, up in enumerate(opening):
            if up:
                stack.append(i)
            else:
                want[stack.pop()] = i
        opens = np.flatnonzero(opening)
        assert dict(zip(opens.tolist(), turn_trie.Parentheses(np.array(opening)).find_close(opens).tolist())) == want
