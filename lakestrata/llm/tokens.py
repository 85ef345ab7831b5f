"""Token ids of texts, word by word.

The vocabulary splits texts at white space before it merges, so the ids of a
text are the ids of its words in a row. Words recur, and each worker keeps those
it has met; only new ones go through the tokenizer. Most new words are letters and
perhaps a closing mark. The letters of many go through it as one text, and since the
vocabulary marks where words end, their ids can be told apart again.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

#: Letters of known words after which a worker starts afresh.
MOST_LETTERS = 12_000_000
LETTERS_AND_MARKS = re.compile(r"([^\W\d_]+)([.,;:!?]*)")
WORD_END = "</w>"


def tokenizer_file() -> str:
    """The vocabulary used unless a caller names another."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [str(t) for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[n for token, n in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, bytes] = {"": b""}
        self.size = 0

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, words: list[str], ids: list[bytes]) -> None:
        self.known.update(zip(words, ids))
        self.size += sum(map(len, words))

    def _learn(self, new: list[str]) -> None:
        simple, others = [], []
        for word in new:
            # The vocabulary is in lower case; a closing sigma depends on what follows it.
            parts = LETTERS_AND_MARKS.fullmatch(word if "Σ" in word else word.lower())
            if parts:
                simple.append((word, *parts.groups()))
            else:
                others.append(word)
        cores = [core for core in {core for _, core, _ in simple} if core not in self.known]
        if cores:
            ids = self._ids([" ".join(cores)])[0]
            ends = (np.flatnonzero(self.closes[ids]) + 1).tolist()
            if len(ends) == len(cores):
                data = ids.tobytes()
                self._add(cores, [data[4 * a:4 * b] for a, b in zip([0, *ends], ends)])
            else:
                others += cores
        others += [marks for marks in {marks for _, _, marks in simple} if marks not in self.known]
        if others:
            self._add(others, [ids.tobytes() for ids in self._ids(others)])
        self._add([word for word, _, _ in simple], [self.known[core] + self.known[marks] for _, core, marks in simple])

    def encode(self, text: str) -> bytes:
        if any(special in text for special in self.specials):
            return self._ids([text])[0].tobytes()
        words = text.replace("\n", " ").split(" ")
        new = [w for w in set(words) if w not in self.known]
        if new:
            if self.size > MOST_LETTERS:
                self.forget()
                new = list(set(words) - {""})
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)
