"""Encoding texts into token ids with a public tokenizer file."""

from __future__ import annotations

import functools
import os
import re
import sys
from array import array
from collections.abc import Iterator

from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

_SPACE = re.compile(rb"[ \t-\r]")
# Marks that may follow a word's letters; together they are one part of their own.
_END_MARKS = "!#$%&*,.:;?"
_LATIN = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")


def default_tokenizer_path() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def pieces(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """Cut a text at white space into pieces of about ``size`` bytes."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + size)
        end = space.start() if space else len(text)
        yield text[start:end]
        start = end


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


class TextEncoder(dict):
    """Encodes UTF-8 texts into packed unsigned 32-bit little-endian ids.

    A tokenizer that drops white space gives a text the ids of its words one
    after the other.  Each distinct word is then encoded once and remembered,
    which is many times faster than encoding running text.  If the tokenizer also
    ignores case and splits punctuation from letters, a word of Latin letters shares
    what is remembered of its lower-case form and of the marks behind it, and
    lower-case letters go straight to the vocabulary.  Tokenizers that keep white
    space get whole texts.

    The name of a special token in a text gives that token's id, as it does when the
    tokenizer encodes the text itself.
    """

    def __init__(self, specification: str, max_words: int = 1_000_000, max_word_bytes: int = 64):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(specification)
        names = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.max_words = max_words
        self.max_word_bytes = max_word_bytes
        self.by_word = self._ids("\n an  ox's\t") == self._ids("an") + self._ids("ox's")
        # The vocabulary of a byte-level tokenizer writes each byte as a character.
        bytes_as_text = ByteLevel(add_prefix_space=False, use_regex=False)
        self.written = {code: bytes_as_text.pre_tokenize_str(chr(code))[0][0] for code in range(0xDF, 0x100)}
        apart = all(any(not char.isalpha() and char not in _END_MARKS for char in name) for name in names)
        self.by_part = (self.by_word and apart and self._ids("Oxen" + _END_MARKS) == self._ids("oxen") + self._ids(_END_MARKS)
                        and self._ids("\u00c9t\u00e9Oxen") == self._letter_ids("\u00e9t\u00e9oxen"))

    def _ids(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _letter_ids(self, letters: str) -> bytes:
        written = letters if letters.isascii() else letters.translate(self.written)
        return packed([token.id for token in self.tokenizer.model.tokenize(written)])

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.by_part:
            letters = text.rstrip(_END_MARKS)
            lower = letters.lower()
            if lower.isascii() and lower.isalpha() or _LATIN.fullmatch(lower):
                if lower == text:
                    return self._letter_ids(lower)
                ids = self[lower.encode()]
                return ids if len(letters) == len(text) else ids + self[text[len(letters):].encode()]
        return self._ids(text)

    def __missing__(self, word: bytes) -> bytes:
        ids = self._encode_word(word)
        if len(word) <= self.max_word_bytes:
            if len(self) >= self.max_words:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if not self.by_word:
            return self._ids(text.decode())
        if len(text) <= 1 << 20:
            return b"".join(map(self.__getitem__, text.split()))
        return b"".join(b"".join(map(self.__getitem__, piece.split())) for piece in pieces(text))


@functools.lru_cache(maxsize=2)
def text_encoder(specification: str) -> TextEncoder:
    """One encoder per Python worker, so its remembered words serve all its tasks."""
    return TextEncoder(specification)


def share_tokenizer(spark: SparkSession, path: str | None = None):
    """Send a tokenizer file (a few MB whatever the corpus) to the executors."""
    with open(path or default_tokenizer_path(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())
