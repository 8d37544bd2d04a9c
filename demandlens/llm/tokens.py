"""Token ids of whole texts from a word-level BPE tokenizer file.

White space never lies inside a token of such a tokenizer, so a text's ids are
those of its words in turn. Words repeat, so each is encoded once per worker.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

#: Words that a worker remembers (some 200 MB); beyond it, it starts afresh.
WORDS_KEPT = 1_000_000

#: Latin letters, and after them ASCII marks other than the apostrophe, which can begin a token with letters.
#: The one letter left out (capital I with a dot) gets a combining mark in lower case.
_LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-&(-/:-@\[-`{-~]*)")


class WordTokenizer:
    """Encodes texts with the tokenizer file at ``path``; ids come as packed ``dtype`` bytes.

    The file is one that lower-cases, drops white space and never joins letters
    with marks other than the apostrophe.
    """

    def __init__(self, path: str):
        # A task has one core; threads of its own would only wait for it.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        # Lower-case Latin letters need neither evening out nor splitting, which take most of the time.
        self._letters = Tokenizer(self._tokenizer.model)
        self._letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        small = self._tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16
        self.dtype = np.dtype("<u2" if small else "<u4")
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        new = set(words).difference(self._known)
        if new:
            if len(self._known) + len(new) > WORDS_KEPT:
                self._known.clear()
                new = set(words)
            self._learn(new)
        return b"".join(map(self._known.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        parts, others = {}, set()
        for word in words:
            latin = _LATIN_WORD.fullmatch(word)
            if latin:
                parts[word] = latin[1].lower(), latin[2]
            else:
                others.add(word)
        others.update(marks for _, marks in parts.values())
        self._remember(self._letters, {letters for letters, _ in parts.values()})
        self._remember(self._tokenizer, others)
        for word, (letters, marks) in parts.items():
            self._known[word] = self._known[letters] + self._known[marks]

    def _remember(self, tokenizer, words: set[str]) -> None:
        new = list(words.difference(self._known))
        kind = "H" if self.dtype.itemsize == 2 else "I"
        for word, code in zip(new, tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self._known[word] = array(kind, code.ids).tobytes()


@lru_cache(maxsize=1)
def worker_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker; the tasks that it runs in turn share what it learned."""
    return WordTokenizer(path)
