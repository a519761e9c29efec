"""Token counts, prefixes and ids against the tokenizers library."""

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadence.llm.tokencount import PrefixCounter, budget_steps, fitting_chars, longest_prefix, prefix_counts, prefix_steps, token_counts, tokens_of_prefix
from cadence.llm.wordids import WordIds

PARTS = ["a", "the", "'s", "'re", "'", " ", "  ", "\n", "\t", "\r\n", "1", "12", "é", "²", "日本", "<|endoftext|>", "<|start", "!", "_",
         "ing", "\x1c", "\x01", "\x02", "\xa0", "\x85", "x'll", "🙂", "A", "THE", "İ", "Σ", "é", "ŉ"]


def texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 9))) for _ in range(n)]


@pytest.fixture(scope="module")
def byte_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_count_at_every_prefix(byte_vocabulary):
    library, counter = Tokenizer.from_file(byte_vocabulary), PrefixCounter(byte_vocabulary)
    for text in texts(400, 1):
        wanted = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counter.prefixes(text).tolist() == wanted
        assert counter.stored(text).tolist() == wanted
        steps = budget_steps(np.array(wanted))
        for limit in range(wanted[-1] + 1):
            assert longest_prefix(steps, limit) == max(i for i, n in enumerate(wanted) if n <= limit)
        assert longest_prefix(steps, 10_000) == len(text)


def test_counts_of_documents(documents, byte_vocabulary):
    counted = token_counts(documents([None, "", "é" * 3, "word " * 3000, "word " * 3000]), byte_vocabulary)
    rows = counted.withColumn("fitting_chars", fitting_chars(counted.budget_steps, 1024)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.over_limit) for r in rows] == [(0, False), (0, False), (6, False), (15000, True), (15000, True)]
    assert [r.n_tokens for r in rows[:2]] == [0, 0] and rows[3].n_tokens == rows[4].n_tokens > 1024 >= rows[3].fitting_chars / 5
    assert token_counts(documents([]), byte_vocabulary).count() == 0


def test_word_ids_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, words = Tokenizer.from_file(path), WordIds(path)
    made = texts(3000, 2)
    for text, ids in zip(made, words.encode(made)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_many_special_tokens_in_a_long_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    count, library = PrefixCounter(path), Tokenizer.from_file(path)
    text = "".join(f"word{n} and<|endoftext|>{' ' * (n % 3)}" for n in range(60)) + "<|endoftext|><|endoftext|>"
    found = count.prefixes(text)
    assert found.tolist() == [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
    start = time.perf_counter()
    count.prefixes(("some words go here " * 7 + "<|endoftext|>") * 2000)
    assert time.perf_counter() - start < 20


def test_counts_put_together_from_parts(byte_vocabulary):
    library, counter = Tokenizer.from_file(byte_vocabulary), PrefixCounter(byte_vocabulary)
    rng = random.Random(7)
    for _ in range(60):
        text = "".join(rng.choice(["plain", "words'll", "日本", "12,5", "x" * 300]) + rng.choice([" ", "\n"]) for _ in range(rng.randint(1, 5))) + "end"
        wanted = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counter.stored(text).tolist() == wanted
        steps = budget_steps(np.array(wanted))
        for limit in range(wanted[-1] + 2):
            assert longest_prefix(steps, limit) == max(i for i, n in enumerate(wanted) if n <= limit)


def test_stored_counts_tell_the_tokens_of_every_prefix(documents, byte_vocabulary):
    library = Tokenizer.from_file(byte_vocabulary)
    made = [None, "", "ends here<|endoftext|> and  goes on", *texts(40, 5)]
    counted = token_counts(documents(made), byte_vocabulary)
    found = {r.doc_id: prefix_counts(r.prefix_steps).tolist() for r in counted.collect()}
    wanted = [[len(library.encode(t[:i], add_special_tokens=False).ids) for i in range(len(t) + 1)] for t in (t or "" for t in made)]
    assert [found[doc_id] for doc_id in sorted(found)] == wanted
    assert any(b < a for counts in wanted for a, b in zip(counts, counts[1:]))
    looked_up = counted.select("doc_id", tokens_of_prefix(counted.prefix_steps, F.lit(12)).alias("n")).orderBy("doc_id").collect()
    assert [r.n for r in looked_up] == [counts[min(12, len(counts) - 1)] for counts in wanted]


def test_large_changes_of_the_count_are_stored_whole():
    counts = np.array([0, 1, 128, 127, 0, 300, 46, 46, 173, 47])
    assert prefix_counts(prefix_steps(counts)).tolist() == counts.tolist()
