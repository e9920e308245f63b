"""Token ids of whole texts, with a bounded memory of pieces seen before."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Pieces whose ids a Python worker remembers (about 130 bytes each).
REMEMBERED = 1_000_000
LONGEST = 100  # characters of a remembered piece
LATIN_ENDS = 0x250  # first code point after the Latin letters
# Signs that are tokens apart from a word before them. Apostrophes are not: they begin endings such as 's.
SIGNS = ".,!?;:%*#$&"
# A space before anything but a word's start: the text is then cut by this pattern's rule, not at every space.
_LOOSE_SPACE = re.compile(r" (?=\s|$)")
_WORD_START = re.compile(r" (?=\S)")
_LINE_SPACE = re.compile(r"[^\S\n]\n|\n[^\S\n]")

# Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, from code point 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_NAMES = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_PROBES = ["word", "Tokenization,", "éàß.\nИЯ", "漢字.,", "one,\nTwo", "sign%%%", "Wow!!", "a;:?", "b#*$&"]


class _Memory(dict):
    """Remembers what ``make`` returned for each short key, until the key goes unused from one ``age`` to the next but one."""

    def __init__(self, make: Callable[[str], bytes]) -> None:
        self._make, self._older = make, {}

    def __missing__(self, key: str) -> bytes:
        value = self._older.get(key)
        if value is None:
            value = self._make(key)
        if len(key) <= LONGEST:
            self[key] = value
        return value

    def age(self) -> None:
        self._older = dict(self)
        self.clear()


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids with a tokenizer file.

    Tokenizers that split on words never join a token across a space that starts
    a word, so a text's ids are those of its pieces, each from one such space to
    the next. Most pieces are frequent words, encoded once and remembered.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        ids = np.arange(self._tokenizer.get_vocab_size(), dtype="<u4").tobytes()
        self._id_bytes = [ids[i : i + 4] for i in range(0, len(ids), 4)]
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        self._normalize = normalizer.normalize_str if normalizer else str
        self._lowers = self._normalize(ascii_letters) == ascii_letters.lower()
        self._plain_ascii = self._lowers or self._normalize(ascii_letters) == ascii_letters
        # Letters up to here are normalized one by one, so a table does it.
        latin = map(chr, range(LATIN_ENDS))
        self._latin = {ord(c): self._normalize(c) for c in latin if c.isalpha()}
        # What a word's leading space becomes, and whether taking pieces apart gives this tokenizer's ids.
        split = splitter.pre_tokenize_str(" a") if splitter else []
        self._space, self._direct = split[0][0][:-1] if len(split) == 1 else " ", True
        self._forget()
        self._direct = b"".join(map(self._after_space, _PROBES)) == self._plain("".join(" " + p for p in _PROBES))
        self._forget()

    def _forget(self) -> None:
        self._pieces, self._starts, self._signs = _Memory(self._after_space), _Memory(self._at_start), _Memory(self._plain)

    def _plain(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _after_space(self, piece: str) -> bytes:
        return self._take_apart(piece, self._pieces, self._space, " ")

    def _at_start(self, piece: str) -> bytes:
        return self._take_apart(piece, self._starts, "", "")

    def _take_apart(self, piece: str, memory: _Memory, mark: str, before: str) -> bytes:
        """Ids of a piece: words of letters, signs after a word, and single line breaks are tokens apart."""
        if self._direct and piece:
            if piece.isalpha():
                if piece.isascii() and self._plain_ascii:
                    letters = piece.lower() if self._lowers else piece
                elif ord(max(piece)) < LATIN_ENDS:
                    letters = piece.translate(self._latin)
                else:
                    letters = self._normalize(piece)
                if letters.isalpha():
                    if not letters.isascii():
                        letters = letters.encode().decode("latin-1").translate(_BYTE_NAMES)
                    return b"".join([self._id_bytes[t.id] for t in self._tokenizer.model.tokenize(mark + letters)])
            else:
                word = piece.rstrip(SIGNS)
                if word and len(word) < len(piece) and word[-1].isalpha():
                    return memory[word] + self._signs[piece[len(word) :]]
                first, *lines = piece.split("\n")
                if lines and first and all(lines) and not _LINE_SPACE.search(piece):
                    return memory[first] + b"".join([self._signs["\n"] + self._starts[line] for line in lines])
        return self._plain(before + piece)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the bytes of little-endian unsigned 32-bit integers."""
        if len(self._pieces) + len(self._starts) > REMEMBERED // 2:
            for memory in (self._pieces, self._starts, self._signs):
                memory.age()
        pieces = [_WORD_START.split(t) if _LOOSE_SPACE.search(t) else t.split(" ") for t in texts]
        ids = self._pieces.__getitem__
        return [self._starts[p[0]] + b"".join(map(ids, p[1:])) for p in pieces]


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return TextEncoder(path)


def id_lists(ids: list[bytes]) -> pa.Array:
    """Ids as an Arrow list column of 32-bit integers."""
    offsets = np.zeros(len(ids) + 1, np.int32)
    np.cumsum([len(i) // 4 for i in ids], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
