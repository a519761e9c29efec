"""Passages that repeat within and across documents. Texts are random words made up for the test."""

import random
import time

from cadence.llm import spans


def test_repeats_go_and_the_rest_stays(documents):
    rng = random.Random(4)
    sentence = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)) + "."
    passage = " ".join(sentence(n) for n in (9, 14, 3, 17, 1, 12))
    own = [[sentence(11), sentence(7)] for _ in range(8)]
    texts = [f"{own[0][0]} {passage} {own[0][1]}", f"{own[1][0]}\n{passage.upper()}\n{own[1][1]}", passage,
             f"{own[3][0]} {own[3][1]}", f"{own[3][0]} {own[3][1]} {sentence(30)}", None, "", f"{own[7][0]} {passage} {own[7][1]} {passage}", "again. " * 40_000]
    docs = documents(texts)
    rows = {r.doc_id: r for r in spans.without_repeats(docs).collect()}
    assert len(rows) == len(texts)
    assert rows[0].text == texts[0] and rows[0].cut_sentences == 0
    assert rows[1].text == f"{own[1][0]}\n{own[1][1]}" and rows[1].cut_sentences == 6
    assert rows[2].text == "" and rows[5].text is None and rows[6].text == ""
    assert rows[3].text == texts[3] and rows[4].text == texts[4]  # 18 shared words are too few
    assert rows[7].text == f"{own[7][0]} {own[7][1]}"
    assert rows[8].text.split() == ["again."]
    assert spans.without_repeats(docs.limit(0)).count() == 0
    assert set(spans.without_repeats(docs).columns) == {*docs.columns, "cut_sentences"}


def test_every_word_of_a_long_repeat_is_in_a_run():
    rng = random.Random(5)
    for _ in range(200):
        text = " ".join("w " * rng.randint(0, 12) + "w." for _ in range(rng.randint(1, 12)))
        found = spans.runs([text], 25)
        covered = {k for i, j in zip(found["i"], found["j"]) for k in range(i, j + 1)}
        assert covered == (set(range(text.count("w"))) if text.count("w") >= 25 else set())


def test_repeats_that_begin_and_end_within_sentences(documents):
    rng = random.Random(6)
    words = lambda n: ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n)]
    for join, some in ((" ", words), ("", lambda n: [chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(n)])):
        passages = [some(50) for _ in range(30)]
        own = [(some(20), some(20)) for _ in range(60)]
        texts = [join.join([*own[k][0], *passages[k % 30], *own[k][1]]) for k in range(60)]
        rows = {r.doc_id: r for r in spans.without_repeats(documents(texts)).collect()}
        assert all(rows[k].text == texts[k] and rows[k].cut_sentences == 0 for k in range(30))
        for k in range(30, 60):
            before, after = join.join(own[k][0]), join.join(own[k][1])
            assert rows[k].text.startswith(before) and rows[k].text.endswith(after) and rows[k].cut_sentences == 1
            rest = rows[k].text[len(before):len(rows[k].text) - len(after)]
            assert len(rest.split() if join else rest) < 2 * spans.MARK_EVERY


def test_long_white_space_takes_time_in_proportion():
    start = time.perf_counter()
    assert spans._sentences("one" + " " * 400_000 + "\n two" + " " * 400_000 + "three") == [["one"], ["two", "three"]]
    assert time.perf_counter() - start < 5
