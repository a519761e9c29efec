"""Benchmark passages in documents. All texts are made up for the test."""

import random
import time

import pytest

from cadence.llm import decontaminate as dc

ITEM = "The quick brown fox jumps over the lazy dog while seven wizards quietly brew their evening tea in copper kettles."


def substring_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(1)
    for _ in range(500):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(a, b))) for a, b in ((1, 70), (0, 90)))
        assert dc.nearest(item, text)[0] == substring_distance(item, text)


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (4, "short item"), (1, ITEM)], "item_id long, text string")


def test_finds_exact_and_edited_items_only(documents, benchmark):
    edited = ITEM.replace("brown", "brawn").replace("wizards ", "wizard ").upper()
    rewritten = " ".join(reversed(ITEM.split()))
    texts = [f"before {ITEM} after", ITEM.replace(" ", "\n  "), f"x{edited}y", rewritten, ITEM[:50], None, "", "short item", "word " * 50_000 + ITEM]
    docs = documents(texts)
    found = dc.leaks(docs, benchmark).collect()
    assert sorted({(r.doc_id, r.item_id, r.distance) for r in found}) == [(0, 1, 0), (1, 1, 0), (2, 1, 2), (7, 4, 0), (8, 1, 0)]
    assert sorted(r.doc_id for r in dc.without_leaks(docs, benchmark).collect()) == [3, 4, 5, 6]
    assert dc.without_leaks(docs, benchmark.limit(0)).count() == len(texts)
    assert dc.leaks(docs.limit(0), benchmark).count() == 0
    assert dc.without_leaks(docs, benchmark).columns == docs.columns


def test_blocks_of_items_cover_them_all(documents, benchmark, monkeypatch):
    monkeypatch.setattr(dc, "BLOCK_CHARS", 1)
    assert dc.leaks(documents([ITEM]), benchmark).count() == 2  # the item is listed twice


def test_short_items_are_found_unchanged(documents, spark):
    benchmark = spark.createDataFrame([(1, "What is 7 + 5?"), (2, "9 * 3.5 = 31.5"), (3, "Name rivers.")], "item_id long, text string")
    texts = ["Sums. what is  7 + 5? Twelve.", "Sums\n9 * 3.5 = 31.5\nmore", "So 9 * 3.5 = 31.5", "9 * 3.5 = 31.55", "Now: 9 * 3.5 = 31.5.", "19 * 3.5 = 31.5.",
             "They asked what is 7 + 5? and went on", "Do not name rivers. Go.", "Hm. Name rivers. Go."]
    found = dc.leaks(documents(texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.distance, r.ends_at) for r in found) == [
        (0, 1, 0, 20), (1, 2, 0, 19), (2, 2, 0, 17), (4, 2, 0, 19), (6, 1, 0, 25), (8, 3, 0, 16)]


def test_search_equals_comparing_every_item_with_the_whole_text():
    rng = random.Random(8)
    words = ["alpha", "beta", "gamma", "delta", "eta"]
    for _ in range(150):
        items = [(n, " ".join(rng.choice(words) for _ in range(rng.randint(8, 14)))) for n in range(4)]
        edited = list(rng.choice(items)[1])
        for _ in range(rng.randint(0, 5)):
            edited[rng.randrange(len(edited))] = rng.choice(["", "x", "yz"])
        text = " ".join([*rng.choices(words, k=rng.randint(0, 30)), "".join(edited), *rng.choices(words, k=20)])
        found = dc.Finder(items, 0.1, 24).search(text)
        least = {n: substring_distance(item, dc.normal(text)) for n, item in items}
        assert {n: d for n, (d, _) in found.items()} == {n: d for n, d in least.items() if d <= len(items[n][1]) // 10}


def test_repetitive_items_take_time_in_proportion():
    item = "the same phrase comes again " * 700 + "and ends."
    start = time.perf_counter()
    assert dc.Finder([(1, item)], 0.05, 24).search("the same phrase comes again and " * 6000) == {}
    assert time.perf_counter() - start < 10
