"""Packings hold every piece once, within capacity and close to the fewest sequences possible."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from cadence.llm import packing


def test_evolved_packings_are_whole():
    rng = random.Random(1)
    sizes = [rng.randint(1, 99) for _ in range(300)]
    first = packing.evolve(sizes, 100, [], 1)
    second = packing.evolve(sizes, 100, [first], 2)
    for bins in (first, second):
        assert sorted(i for items in bins for i in items) == list(range(300))
        assert max(sum(sizes[i] for i in items) for items in bins) <= 100
    assert len(second) <= len(first)


def test_pieces_and_offsets(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(2)
    texts = [None, "", "a " * 63, "a " * 64, "a " * 200, *("b " * rng.randint(0, 60) for _ in range(2500))]
    rows = packing.packed_sequences(documents(texts), path, capacity=64).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_document[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        found = sorted(by_document[i], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in found] == [
            (k, at, len(ids[at:at + 64]), crc32(np.array(ids[at:at + 64], "<u4").tobytes())) for k, at in enumerate(range(0, len(ids), 64))]
    for each in by_sequence.values():
        each.sort(key=lambda r: r.offset)
        assert [r.offset for r in each] == [sum(x.length for x in each[:k]) for k in range(len(each))]
        assert sum(r.length for r in each) <= 64
    assert len(by_sequence) <= 1.02 * sum(r.length for r in rows) / 64 + 1
    assert packing.packed_sequences(documents([]), path).count() == 0


def test_very_short_texts_fill_sequences(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.packed_sequences(documents([None, ""] * 4000), path).collect()
    assert len(rows) == len({r.doc_id for r in rows}) == 8000
    assert len({(r.sequence_id, r.offset) for r in rows}) == 8000
    assert len({r.sequence_id for r in rows}) == 2 and max(r.offset for r in rows) < 4096


def fewest(sizes, capacity):
    """The fewest sequences for ``sizes``, by trying every way."""
    best = len(sizes)

    def place(k, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(sizes):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= sizes[k]}:
            left = list(rooms)
            left.remove(room)
            place(k + 1, [*left, room - sizes[k]])
        place(k + 1, [*rooms, capacity - sizes[k]])

    place(0, [])
    return best


def test_small_packings_are_as_small_as_possible():
    rng = random.Random(3)
    for seed in range(40):
        sizes = [rng.randint(5, 60) for _ in range(8)]
        assert len(packing.evolve(sizes, 100, [], seed)) == fewest(sizes, 100)
