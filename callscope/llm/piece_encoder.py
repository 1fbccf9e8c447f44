"""Token ids of texts, as a tokenizer file defines them, with repeated words encoded once."""

from __future__ import annotations

import os
import re
import sys
from array import array

from tokenizers import Tokenizer

MEMO_WORDS = 500_000

_LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]+)")
_LETTERS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
_LINES = re.compile(r"\S+(?:\n\S+)+")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {**{byte: chr(byte) for byte in printable}, **{byte: chr(256 + k) for k, byte in enumerate(others)}}


_BYTE_LETTERS = _byte_letters()
_loaded: dict[str, PieceEncoder] = {}


def _as_bytes(ids: list[int]) -> bytes:
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


class PieceEncoder:
    """Encodes whole texts with the tokenizers library; ids come as little-endian unsigned 32-bit bytes.

    Byte-level tokenizers always end a piece before a lone space that follows
    a visible character. Texts are split there, and the library encodes each
    distinct word once. When the memory of words is full, those not met again
    until it is full the next time are forgotten. Texts
    with special strings or with runs of white space, and all texts of other
    kinds of tokenizers, go to the library in larger parts or whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        kind = self.tokenizer.pre_tokenizer
        self.by_word = (type(kind).__name__ == "ByteLevel" and kind.use_regex and not kind.add_prefix_space
                        and self.tokenizer.normalizer is None)
        self.memo: dict[str, bytes | None] = _Memo(self._encode_word)
        self.starts: dict[str, bytes] = _Memo(self._encode_start)
        self.marks: dict[str, bytes] = _Memo(self._model_ids)

    def whole(self, text: str) -> bytes:
        """Ids of a text, encoded by the library in one call."""
        return _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _model_ids(self, piece: str) -> bytes:
        """Ids of one piece that the tokenizer would not split further."""
        letters = piece.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return _as_bytes([token.id for token in self.tokenizer.model.tokenize(letters)])

    def _encode_start(self, word: str) -> bytes:
        """Ids of a word with no space before it."""
        if _LETTERS.fullmatch(word):
            return self._model_ids(word)
        if parts := _LETTERS_THEN_MARKS.fullmatch(word):
            return self.starts[parts[1]] + self.marks[parts[2]]
        return self.whole(word)

    def _encode_word(self, word: str) -> bytes | None:
        """Ids of a space and a word; None if white space follows that space, where no piece need end."""
        if _LETTERS.fullmatch(word):
            return self._model_ids(" " + word)
        if parts := _LETTERS_THEN_MARKS.fullmatch(word):
            return self.memo[parts[1]] + self.marks[parts[2]]
        if not word or word[0].isspace():
            return None
        if _LINES.fullmatch(word):
            first, *lines = word.split("\n")
            return self.memo[first] + b"".join([self.marks["\n"] + self.starts[line] for line in lines])
        return self.whole(" " + word)

    def encode(self, text: str) -> bytes:
        """Ids of a text without begin, end or other added special tokens."""
        if not text:
            return b""
        if not self.by_word or any(mark in text for mark in self.special):
            return self.whole(text)
        if len(self.memo) + len(self.starts) > MEMO_WORDS:
            for memo in (self.memo, self.starts, self.marks):
                memo.age()
        first, *words = text.split(" ")
        try:
            return self.starts[first] + b"".join(map(self.memo.__getitem__, words))
        except TypeError:
            first, *parts = _LONE_SPACE.split(text)
            return self.whole(first) + b"".join([self.memo[part] for part in parts])


class _Memo(dict):
    def __init__(self, make):
        super().__init__()
        self.make, self.before = make, {}

    def __missing__(self, word: str) -> bytes | None:
        made = self[word] = self.before[word] if word in self.before else self.make(word)
        return made

    def age(self) -> None:
        """Start anew, but remember what was known until the next time."""
        self.before = dict(self)
        self.clear()


def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file; a worker process loads each file once."""
    if path not in _loaded:
        _loaded[path] = PieceEncoder(path)
    return _loaded[path]
