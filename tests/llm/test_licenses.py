"""Licence phrases against a plain search, and notices with changed words. Texts are made up."""

import random

from cadence.llm.license_texts import NOTICES, PHRASES
from cadence.llm.licenses import Scanner, license_scan


def test_phrase_places_equal_a_plain_search():
    rng, scanner = random.Random(3), Scanner(PHRASES, NOTICES)
    vocabulary = "gnu general public license apache cc by mit the and version 3 of permission x".split()
    for _ in range(3000):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 14))]
        places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        got = scanner.scan(" ".join(words))
        assert got[:5] == (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
                           ",".join(sorted({label for _, label in places})))
        assert 0 <= got[6] <= 1


def test_documents(documents):
    changed = NOTICES["mit"][1].replace("restriction", "limits")
    rows = license_scan(documents([None, "", "MIT-License, mit license", changed, "the rights to use", "plain " * 50_000])).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows[:3]] == [
        (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (4, 2, 0, 2, "mit", "mit")]
    assert rows[3].labels == "mit" and rows[3].n_base == 0 and rows[3].score > 0.95 and len(rows[3].spans) == 1
    assert [(r.labels, r.score) for r in rows[4:]] == [("", 0.0)] * 2
    assert license_scan(documents([])).count() == 0


def test_warranty_disclaimers_belong_to_their_notices():
    scanner = Scanner(PHRASES, NOTICES)
    for label, words in (
        ("mit", "in no event shall the authors or copyright holders be liable for any claim, damages or other liability"),
        ("bsd", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"),
        ("bsd", "procurement of substitute goods or services; loss of use, data, or profits; or business interruption"),
        ("isc", "the author disclaims all warranties with regard to this software including all implied warranties"),
    ):
        assert scanner.scan(words)[5:7] == (label, 1.0)
    for label in ("mit", "bsd", "isc"):
        found = scanner.scan(NOTICES[label][-1])
        assert found[5:7] == (label, 1.0) and len(found[7]) == 1
