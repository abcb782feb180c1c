"""Token ids of whole texts, with the ids of repeated words remembered."""

from __future__ import annotations

import re
import sys
from array import array
from codecs import charmap_decode
from functools import lru_cache

from tokenizers import Tokenizer

_GAP = re.compile(r"(?<=\S) (?=\S)")
#: Letters that are stable under normalization and lower-cased one by one.
_LATIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Such a word and marks that always start a token of their own after it.
_MARKED = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*]+)")
_LINE_END = re.compile(r"(?<=\S)\n(?=\S)")


class _Irregular(Exception):
    """A text in which a space touches other white space."""


class _Pieces(dict):
    """Little-endian 32-bit ids of ``space + piece``, filled as pieces appear."""

    def __init__(self, tokenizer: Tokenizer, space: str, most: int, longest: int):
        super().__init__()
        self.tokenizer, self.space, self.most, self.longest = tokenizer, space, most // 2, longest
        self.older: dict[str, bytes] = {}
        #: Ids of pieces that follow a line end or start a text.
        self.starts = self if not space else _Pieces(tokenizer, "", most // 4, longest)
        spell = tokenizer.pre_tokenizer.pre_tokenize_str
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.lowers = normalize("A") == "a"
        self.lead = spell(normalize(f"{space}a"))[0][0][:-1]
        #: How the model's vocabulary writes each byte of a Latin letter.
        shown = [chr(c) for c in range(256)]
        for letter in filter(str.isalpha, map(chr, range(192, 256))):
            for byte, sign in zip(letter.encode(), spell(letter)[0][0]):
                shown[byte] = sign
        self.shown = "".join(shown)
        self.tokenize = tokenizer.model.tokenize
        self.line_end = self.encode("\n")

    def encode(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.pop(piece, None)
        if ids is None:
            if not piece or piece[0].isspace() or piece[-1].isspace():
                raise _Irregular
            if _LATIN.fullmatch(piece):
                word = piece.lower() if self.lowers else piece
                if not word.isascii():
                    word = charmap_decode(word.encode(), "strict", self.shown)[0]
                ids = _packed([token.id for token in self.tokenize(self.lead + word)])
            elif marked := _MARKED.fullmatch(piece):
                ids = self[marked[1]] + self.starts[marked[2]]
            elif _LINE_END.search(piece):
                before, after = _LINE_END.split(piece, maxsplit=1)
                return self[before] + self.line_end + self.starts[after]
            else:
                ids = self.encode(self.space + piece)
        if len(piece) <= self.longest:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


def _packed(ids: list[int]) -> bytes:
    ids = array("I", ids)
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


class Encoder:
    """Encodes texts exactly as the tokenizer in ``path`` does without added special tokens.

    For byte-level word BPE. A single space between two other characters always starts a new
    token there, and a single line end is one of its own or none, so what lies between them is
    encoded on its own and remembered; a word of Latin letters needs only the merges. ``most`` bounds the pieces that are remembered, not
    those that are encoded.
    """

    def __init__(self, path: str, most: int = 600_000, longest: int = 40):
        self.pieces = _Pieces(Tokenizer.from_file(path), " ", most, longest)

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        try:
            return self.pieces.starts[first] + b"".join(map(self.pieces.__getitem__, rest))
        except _Irregular:
            first, *rest = _GAP.split(text)
            return self.pieces.encode(first) + b"".join([
                self.pieces.encode(" " + x) if x[-1].isspace() else self.pieces[x] for x in rest])


@lru_cache(maxsize=2)
def encoder(path: str, most: int = 600_000) -> Encoder:
    """One encoder per file and Python worker."""
    return Encoder(path, most)
