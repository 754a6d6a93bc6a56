"""Fast, exact encoding of many texts with one word-level BPE file of the `tokenizers` library."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# Letters whose lower-casing and composition depend on nothing around them, then a run of symbols.
# Apostrophes are left out: the tokenizer reads contractions at them.
PLAIN_WORD = re.compile("([a-zA-ZÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")
# Characters that str.split() takes for white space and the tokenizer does not.
SEPARATOR_CONTROLS = re.compile("[\x1c-\x1f]")
END_OF_WORD = "</w>"
ID_TYPE = np.dtype("<u4")


def _byte_letters() -> dict[int, int]:
    """Byte-level BPE writes bytes without a printable Latin-1 character as the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(rest)}


class _Learned(dict):
    """A dictionary that computes and keeps the values of keys it lacks."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.compute(key)
        return value


class TextEncoder:
    """Encodes whole texts to little-endian unsigned 32-bit ids, equal to those of ``Tokenizer.encode``.

    The file must drop white space, lower-case, and cut words before merging, so that a text's ids are
    the ids of its white-space separated words in order.  Each word is then encoded once and looked up
    later.  About ``capacity`` words are remembered.  Strings of special tokens are ordinary text.
    """

    def __init__(self, path: str, capacity: int = 200_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        if self.tokenizer.model.end_of_word_suffix != END_OF_WORD:
            raise ValueError("the tokenizer file must mark word ends")
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.raw = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self.words, self.runs = _Learned(self._word), _Learned(self._run)
        self.runs[""] = b""

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, as bytes; null and empty texts have none."""
        out = []
        for text in texts:
            if not text:
                out.append(b"")
            elif SEPARATOR_CONTROLS.search(text):
                out.append(self._whole(text))
            else:
                out.append(b"".join(map(self.words.__getitem__, text.split())))
                if len(self.words) > self.capacity:
                    self._forget()
        return out

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=ID_TYPE).tobytes()

    def _word(self, word: str) -> bytes:
        match = PLAIN_WORD.fullmatch(word)
        return self.runs[match[1].lower()] + self.runs[match[2]] if match else self._whole(word)

    def _run(self, run: str) -> bytes:
        """Ids of one run of letters or symbols."""
        if not run.isascii():
            run = run.encode().decode("latin-1").translate(self.letters)
        raw = self.raw
        return b"".join([raw[token.id] for token in self.merge(run)])


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return TextEncoder(path)


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the word-level file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
