"""Fingerprints of edited texts, and the search for near ones against a comparison of all. Texts are made up."""

import random

from cadence.llm.fingerprints import BITS, fingerprint, fingerprints_of, likeness, near_counts, near_fingerprints


def test_likeness_tells_edited_texts_from_others(spark):
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(3000)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(60, 400))) for _ in range(200)]
    rows = [(t, t[:len(t) * 2 // 3] + other[:len(t) // 3], other) for t, other in zip(texts, texts[1:] + texts[:1])]
    marked = spark.createDataFrame(rows, "a string, edited string, other string").select(
        *[fingerprints_of(c).alias(c) for c in ("a", "edited", "other")])
    found = marked.select(likeness("a", "a").alias("same"), likeness("a", "edited").alias("edited"), likeness("a", "other").alias("other")).collect()
    assert all(r.same == 1.0 and 0 <= r.other < r.edited < 1 for r in found)
    assert sum(r.edited for r in found) / len(found) > 0.6 and sum(r.other for r in found) / len(found) < 0.15


def test_odd_texts(spark):
    assert fingerprint(None) == fingerprint("") == fingerprint(" \n") == "0" * (BITS // 4)
    assert fingerprint("word") != fingerprint("other") and len(fingerprint("word")) == BITS // 4
    assert fingerprint("Same  TEXT") == fingerprint("same text")
    long = " ".join(map(str, range(200_000)))
    assert (int(fingerprint(long), 16) ^ int(fingerprint(long + " end"), 16)).bit_count() <= 2
    text = "".join(chr(0x4E00 + 37 * n % 5000) for n in range(300))  # a script without spaces
    assert (int(fingerprint(text), 16) ^ int(fingerprint(text[:280]), 16)).bit_count() < 30


def test_search_equals_a_comparison_of_all(spark):
    rng = random.Random(4)
    known = [rng.getrandbits(BITS) for _ in range(150)] + [0, (1 << BITS) - 1]
    for _ in range(400):  # crowds around a few of them
        known.append(known[rng.randrange(5)] ^ sum(1 << b for b in rng.sample(range(BITS), rng.randint(0, 6))))
    asked = rng.sample(known, 60) + [rng.getrandbits(BITS)]
    table = [spark.createDataFrame([(n, f"{fp:0{BITS // 4}x}") for n, fp in enumerate(fps)] + [(-1, None)], "doc_id long, fingerprint string")
             for fps in (asked, known)]
    for bits in (0, 2, 3):
        pairs = {(int(r["query"], 16), int(r.fingerprint, 16), r.bits) for r in near_fingerprints(*table, bits).collect()}
        assert pairs == {(a, b, (a ^ b).bit_count()) for a in asked for b in known if (a ^ b).bit_count() <= bits}
        assert near_fingerprints(*table, bits).count() == len(pairs)
    counts = {r.doc_id: r.n_near for r in near_counts(*table).collect()}
    assert counts == {n: sum((a ^ b).bit_count() <= 3 for b in known) for n, a in enumerate(asked)} | {-1: 0}
    assert near_counts(table[0].limit(0), table[1]).count() == 0
