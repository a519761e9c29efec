"""Spelling variants against a comparison of all pairs of words. Words are made up."""

import random
import re
from collections import Counter

import numpy as np

from cadence.llm import spelling
from cadence.llm.spelling import LOWER, UPPER, Filter, edits, keys, variants


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(texts, times=10):
    found = Counter(w.translate(str.maketrans(UPPER, LOWER)) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in found.items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(rows)


def test_equals_a_comparison_of_all_pairs(documents):
    rng = random.Random(5)
    stems = ["".join(rng.choice("aabcé") for _ in range(rng.randint(7, 9))) for _ in range(30)]
    words = ["dddddddd"] * 2 + ["ddddddde"] * 30 + ["ddddddee"] * 400  # a form that has a form itself
    for stem in stems:
        words += [stem] * rng.choice([2, 5, 30, 400])
        for _ in range(12):
            at = rng.randrange(len(stem))
            words += [stem[:at] + rng.choice(["", "a", "ÿ", stem[at] * 2]) + stem[at + 1:]] * rng.choice([1, 2, 3, 40])
    rng.shuffle(words)
    texts = [" ".join(words[at::40]) for at in range(40)] + [None, "", "12 ?! __", "Aabcdefg-AABCDEFG aabcdefG", "ß" * 9 + " " + "ß" * 9]
    got = sorted(map(tuple, variants(documents(texts)).collect()))
    assert got == expected(texts)
    assert sum(row[1] is not None for row in got) > 20 and ("dddddddd", "ddddddde", "ddddddee", 2, 1, 30) in got


def test_very_long_words_and_empty_tables(documents):
    long = "ab" * 60_000
    texts = [f"{long} {long} {long}x {long}x", "short " * 50_000]
    assert sorted((r.n, r.n_near, len(r.word)) for r in variants(documents(texts)).collect()) == [(2, 1, 120_000), (2, 1, 120_001)]
    assert variants(documents([])).count() == 0 and variants(documents([None, ""])).count() == 0


def test_keys_of_edits_are_those_of_the_edited_words():
    words, letters = ["abba", "a", "caab"], "abc"
    found = {(int(w), int(k)) for word, key, _ in edits(words, np.array([ord(c) for c in letters], np.uint64)) for w, k in zip(word, key)}
    made = {(n, w[:i] + c + w[i + 1:]) for n, w in enumerate(words) for i in range(len(w)) for c in ["", *letters] if not c or c > w[i]}
    assert found == {(n, int(keys([w])[0])) for n, w in made}


def test_filter_never_misses_a_word():
    rng = np.random.default_rng(1)
    known, size = rng.integers(0, 1 << 63, 50_000).astype(np.uint64), rng.integers(7, 90, 50_000)
    lengths, counts = np.unique(np.minimum(size, spelling.LAST_SHARD), return_counts=True)
    for blocks, most in ((spelling.MAX_BLOCKS, 0.01), (3000, 1.0)):  # the second is far too full
        f = Filter.sized(dict(zip(lengths.tolist(), counts.tolist())), blocks)
        block, bits = f.places(known, size)
        np.bitwise_or.at(f.bits, block, bits)
        assert f.may_hold(known, size).all() and len(f.bits) <= blocks
        assert f.may_hold(rng.integers(0, 1 << 63, 50_000).astype(np.uint64), size).mean() <= most
