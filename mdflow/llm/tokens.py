"""Token ids of whole texts with a tokenizer file, encoding each distinct word once per worker."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

#: Words kept with their ids; a fuller cache starts anew, which bounds a worker's memory.
CACHED_WORDS = 1_000_000
LONGEST_CACHED = 64


def tokenizer_path(name: str) -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Ids of a text as little-endian 32-bit bytes, equal to encoding the whole text at once.

    For tokenizers that drop white space and close every word with an end mark:
    there, text between two spaces is encoded the same wherever it stands.
    """

    def __init__(self, path: str, end: str = "</w>"):
        self.tokenizer = Tokenizer.from_file(path)
        self.closes = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            self.closes[i] = token.endswith(end)
        self.words: dict[str, bytes] = {"": b""}
        self.marks = {c: self._ids(c) for c in ",."}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        known = self.words
        stems = {w[:-1] if w[-1] in self.marks else w for w in words}
        letters = [w for w in stems if w not in known and w.isalpha() and len(w) <= LONGEST_CACHED]
        raw = self._ids(" ".join(letters))
        stops = (4 * (np.flatnonzero(self.closes[np.frombuffer(raw, "<u4")]) + 1)).tolist()
        if len(stops) == len(letters):  # else a word falls into several parts, and each is encoded by itself below
            for word, start, stop in zip(letters, [0, *stops], stops, strict=False):
                known[word] = raw[start:stop]
        for word in words:
            if word not in known:
                stem = known.get(word[:-1]) if word[-1] in self.marks and word[:-1].isalpha() else None
                known[word] = self._ids(word) if stem is None else stem + self.marks[word[-1]]

    def __call__(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if len(self.words) > CACHED_WORDS:
            self.words = {"": b""}
        known = self.words
        new = [w for w in set(words) if w not in known]
        if new:
            self._learn(new)
        return b"".join(map(known.__getitem__, words))
