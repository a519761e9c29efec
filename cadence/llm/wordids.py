"""Token ids of a BPE vocabulary with word ends, for large amounts of text.

White space never enters a token of such a vocabulary, so a text's ids are those of its
words. Each batch of texts has its new words encoded together and frequent ones are kept.
Words of ASCII and common Latin letters go through a fast byte-pair encoder loaded with the
same vocabulary; all others, and texts that hold special tokens, go through the vocabulary's
own library. Both give the same ids.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from .tokencount import byte_of_symbol

#: Words whose ids one Python worker keeps.
_KEPT = 400_000
#: Characters of a batch of texts that are split into words at a time; a text is never divided.
_AT_ONCE = 1 << 22
#: Characters that lower-case one to one and are their own composed form.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-įĴ-ňŊ-ž]+")
_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s\x02]|_)+|\x02")
#: End of a word, and end of a text part: neither is in ``_PLAIN``.
_END, _STOP = "\x01", "\x02"


#: Characters at which Python splits words but the vocabulary's library does not.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")


class _Known(dict):
    """Ids of the words that are kept; those of the current batch's other words are in ``others``."""

    others: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        return self.others[word]


class WordIds:
    """Ids as ``tokenizers`` gives them for the vocabulary file at ``path``, without added special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.library = Tokenizer.from_file(path)
        self.special = [t["content"] for t in spec["added_tokens"]]
        symbols, end = byte_of_symbol(), spec["model"]["end_of_word_suffix"]
        texts = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in self.special:
                body = token.removesuffix(end)
                texts[bytes(symbols[c] for c in body) + (_END.encode() if body != token else b"")] = i
        # A last byte joins its word end before anything else merges; all else merges in order of id.
        order = sorted(texts, key=lambda t: (len(t) > 1, not (len(t) == 2 and t.endswith(b"\x01")), texts[t]))
        self.id_of_rank = np.array([texts[t] for t in order], np.uint32)
        self.fast = tiktoken.Encoding("words", pat_str=f"[^{_END}]+{_END}", special_tokens={},
                                      mergeable_ranks={t: n for n, t in enumerate(order)})
        self.stop = order.index((_STOP + _END).encode())
        self.known = _Known()

    def _library_ids(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _new(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words, as little-endian unsigned 32-bit integers."""
        plain = [w for w in words if _PLAIN.fullmatch(w)]
        found = {w: self._library_ids(w) for w in set(words).difference(plain)}
        if plain:
            pieces = _PIECE.findall(_STOP.join(plain).lower() + _STOP)
            ranks = np.array(self.fast.encode_ordinary(_END.join(pieces) + _END), np.int64)
            ids = self.id_of_rank[ranks].astype("<u4").tobytes()
            ends = (np.flatnonzero(ranks == self.stop) * 4).tolist()
            found |= {w: ids[a:b] for w, a, b in zip(plain, [0, *(e + 4 for e in ends)], ends)}
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        found, start, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= _AT_ONCE or end == len(texts):
                found += self._encoded(texts[start:end])
                start, size = end, 0
        return found

    def _encoded(self, texts: list[str]) -> list[bytes]:
        odd = [any(map(t.__contains__, self.special)) or bool(_SEPARATORS.search(t)) for t in texts]
        words = [[] if o else t.split() for t, o in zip(texts, odd)]
        new = self._new(list(set(chain.from_iterable(words)).difference(self.known)))
        if len(self.known) < _KEPT:
            self.known.update(new)
        self.known.others = new
        return [self._library_ids(t) if o else b"".join(map(self.known.__getitem__, w))
                for t, o, w in zip(texts, odd, words)]


@lru_cache(1)
def word_ids(path: str) -> WordIds:
    """The encoder of a vocabulary file, kept by each Python worker."""
    return WordIds(path)
