"""SimHash groups against all pairs. Texts are random words made up for the test."""

import random

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cadence.llm import simhash


def by_definition(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest id reachable over fingerprints within two bits, by comparing all pairs."""
    label = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 2 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_groups_equal_all_pairs(documents):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    long = [word() for _ in range(400)]
    texts = [None, "", " \t\n", "one", "One two", "É é", "x " * 5000, *["same text in many rows"] * 20]
    for _ in range(60):
        near = long[:]
        near[rng.randrange(400)] = word()
        texts += [" ".join(near), " ".join(word() for _ in range(12))]
    rows = simhash.near_duplicates(documents(texts)).collect()
    assert len(rows) == len(texts)
    prints = [(r.doc_id, int(r.fingerprint, 16)) for r in rows]
    assert all(p == by_definition(texts[i]) and len(r.fingerprint) == 16 for (i, p), r in zip(prints, rows))
    assert {r.doc_id: r.component_id for r in rows} == components(prints)
    assert len({r.component_id for r in rows}) < len(texts) - 20


def test_crowded_index_entries_lose_no_link(spark):
    """Hundreds of fingerprints that share four bytes, some of them chained two bits apart."""
    rng = random.Random(6)
    base = 0x0123456789ABCDEF
    prints = {base ^ rng.getrandbits(7) ^ (rng.getrandbits(6) << 20) for _ in range(300)}
    found = simhash.links(spark.createDataFrame([(p,) for p in prints], "fp long")).collect()
    assert all((r.a ^ r.b).bit_count() <= 2 for r in found)
    linked = simhash.connected_components(spark.createDataFrame([tuple(r) for r in found], "a long, b long"))
    got = {r.id: r.component for r in linked.collect()}
    assert {p: got.get(p, p) for p in prints} == components([(p, p) for p in prints])


def test_one_row_of_each_group_stays(spark, documents):
    docs = documents([(3, "a b c d"), (2, "a b c d"), (2, "a b c d"), (2, "other words here now"), (None, "a b c d"), (None, "nameless text only")])
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, "nameless text only"), (2, "a b c d"), (2, "other words here now")]
    assert simhash.one_of_each(docs.limit(0)).count() == simhash.near_duplicates(docs.where(F.lit(False))).count() == 0
