"""Token ids of whole texts, with every frequent word encoded once per task.

Many tokenizers part a text at white space and encode each word on its own.
For these the ids of a text are the ids of its words in order, so words seen
before are looked up.  Whether a tokenizer is of this kind is tried on its own
normalizer and pre-tokenizer; all others encode whole texts.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from functools import lru_cache

from voltaic.llm.word_hashes import give_back_memory

#: Words a lookup table holds; with the one before it, twice as many are known.
KNOWN_WORDS = 100_000
#: Letters below this one are classed alike by every version of Unicode.
_LATIN_END = "ɐ"
_PROBE = "ab  cd,ef\n12 .x é's  -5,-"


class _Letters(dict):
    """How the pre-tokenizer writes each letter for the model."""

    def __init__(self, pre_tokenizer) -> None:
        self.pre_tokenizer = pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.pre_tokenizer.pre_tokenize_str(chr(code)))
        return self[code]


class _Words(dict):
    """Ids of words as packed 32-bit integers; a word not yet known is encoded."""

    def __init__(self, tokenizer) -> None:
        super().__init__({"": b""})
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.letters = _Letters(tokenizer.pre_tokenizer)
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        if word.isalpha():
            # A run of letters is one unit for the model, which is by far the quickest way in.
            if word.isascii():
                return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()
            if max(word) < _LATIN_END:
                return array("I", [t.id for t in self.model.tokenize(word.translate(self.letters))]).tobytes()
        elif word[-1:] in (",", ".") and word[:-1].isalpha():
            return self[word[:-1]] + self[word[-1]]
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def age(self) -> None:
        """Keep the words used of late and forget the others."""
        if len(self) > KNOWN_WORDS:
            self.older = self.copy()
            self.clear()
            self[""] = b""


def encodes_words_alone(tokenizer) -> bool:
    """Whether a tokenizer lower-cases, drops white space and encodes each word without its neighbours."""
    norm, pre = tokenizer.normalizer, tokenizer.pre_tokenizer
    if norm is None or pre is None or norm.normalize_str("Ab É") != "ab é":
        return False
    parts = lambda text: [part for part, _ in pre.pre_tokenize_str(text)]
    ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    alone = parts("abcxyz") == ["abcxyz"] and parts(norm.normalize_str(_PROBE)) == [p for w in _PROBE.split() for p in parts(w)]
    return alone and ids(_PROBE) == [i for w in _PROBE.split() for i in ids(w)]


class TokenIds:
    """Encodes texts with a vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = encodes_words_alone(self.tokenizer)
        self.words = _Words(self.tokenizer)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers, without special tokens."""
        # A special token may span words, and the order of lower-casing and composing can matter.
        odd = "<|" in text or not (text.isascii() or unicodedata.is_normalized("NFC", text)) or "Σ" in text or "İ" in text
        if odd or not self.by_word:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self.words.age()
        return b"".join(map(self.words.__getitem__, text.lower().replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """The encoder for a file, loaded once in each task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenIds(path)


def forget_token_ids() -> None:
    """Release the encoder at the end of a task, as its worker may do other work next."""
    token_ids.cache_clear()
    give_back_memory()
