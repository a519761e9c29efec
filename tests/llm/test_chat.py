"""Conversations come back from their rendered form. Turns are made up of the template's own marks."""

import hashlib
import random

from cadence.llm import chat

PARTS = ["[INST]", "[/INST]", " ", "</s>", "<s>", "\\", "[", "]", "a", "\n", " [/SYS]", "[ROLE x] ", " [/ROLE]", "<", "é"]


def test_round_trip_and_digests(spark):
    rng = random.Random(1)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool", "", "x] y", None]),
             rng.choice([None, "".join(rng.choice(PARTS) for _ in range(rng.randint(0, 7)))])) for c in range(300) for t in range(rng.randint(1, 6))]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.read_back(chat.formatted_turns(turns)).collect()}
    assert len(got) == 300
    for c, r in got.items():
        mine = [(role or "", text or "") for _, _, role, text in sorted((x for x in rows if x[0] == c), key=lambda x: x[1])]
        loss = "".join(text for role, text in mine if role == "assistant")
        assert r.n_turns == len(mine) and r.loss_chars == len(loss)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in mine).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.read_back(chat.formatted_turns(turns.limit(0))).count() == 0


def test_plain_texts_are_not_escaped():
    assert chat.render("user", r"a < b, C:\temp [1]") == r"[INST] a < b, C:\temp [1] [/INST]"
    assert chat.render("assistant", "</s>") == r"<s>\</s></s>"


def test_repeated_and_unnumbered_turns_all_count(spark):
    rows = [(1, None, "user", "b"), (1, 2, "user", "a"), (1, 2, "user", "a"), (None, 1, "user", "c")]
    got = {r.conv_id: r.n_turns for r in chat.read_back(chat.formatted_turns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert got == {1: 3, None: 1}
