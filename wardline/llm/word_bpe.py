"""Token ids of many texts by a tokenizer that never looks across white space.

Words repeat, so each distinct word of a batch is encoded once, by the tokenizers
library, and the ids of the texts are put together from those of their words.
"""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

KEPT_WORDS = 300_000


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default in the one that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each worker process, so that it knows the words of earlier tasks."""
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts without special tokens; their names in a text are ordinary text.

    The tokenizer must lower-case, and split at white space and between letters
    and other signs. At most ``KEPT_WORDS`` words are remembered, and one batch's.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has; a null text has none."""
        # Arrow's lower-casing misreads an array that is a slice of a longer one, so a whole one is made.
        whole = texts.cast(pa.large_string()).fill_null("").take(pa.array(np.arange(len(texts))))
        plain = pc.ascii_lower(whole)
        # A full stop or comma that ends a word is a token of its own anyway.
        plain = pc.replace_substring_regex(plain, r"([a-z])([.,])(\s|$)", r"\1 \2\3")
        words = pc.split_pattern(pc.replace_substring(plain, "\n", " "), " ")
        distinct = words.flatten().dictionary_encode()
        numbers = self._numbers(distinct.dictionary.to_pylist())[distinct.indices.to_numpy()]
        counts = self.starts[numbers + 1] - self.starts[numbers]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.starts[numbers] - ends[:-1], counts) + np.arange(ends[-1])]
        bounds = words.offsets.to_numpy()
        return ids, np.diff(ends[bounds - bounds[0]])

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Where the ids of each word begin in ``starts``; new words are encoded first."""
        if len(self.known) > KEPT_WORDS:
            self._forget()
        new = [word for word in words if word not in self.known]
        if new:
            found = self._encode_words(new)
            ends = self.starts[-1] + np.cumsum([len(ids) for ids in found])
            self.known |= zip(new, range(len(self.known), len(self.known) + len(new)), strict=True)
            flat = np.fromiter((i for ids in found for i in ids), dtype=np.uint32)
            self.ids, self.starts = np.concatenate([self.ids, flat]), np.concatenate([self.starts, ends])
        return np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Words of letters a to z need no normalising or splitting; the others take the whole way."""
        simple = [word.isascii() and word.isalpha() and word.islower() for word in words]
        rest = iter(self.tokenizer.encode_batch([w for w, s in zip(words, simple, strict=True) if not s], add_special_tokens=False))
        model = self.tokenizer.model
        return [[t.id for t in model.tokenize(w)] if s else next(rest).ids for w, s in zip(words, simple, strict=True)]
