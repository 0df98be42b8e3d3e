"""Token ids of whole texts, with each distinct word encoded once per Python worker."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

#: Id appended to every document.
END = 1

#: Words kept in a worker's cache before the older half goes; a bound on memory, not on results.
CACHE_WORDS = 700_000

_SIMPLE = regex.compile(r"[!-~¡-ɏ]+")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_PLAIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names, on whichever machine asks."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with a vocabulary of lower-case words that drops white space.

    Such a tokenizer treats the parts between spaces independently, so a text's ids are its words'
    ids in a row. Words of Latin letters, digits and punctuation are lower-cased and split here
    before the library merges their pieces; any other word goes through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _packed(self, ids: list[int]) -> bytes:
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        if found is None:
            if len(self.pieces) >= CACHE_WORDS:
                self.pieces.clear()
            text = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
            found = self.pieces[piece] = self._packed([t.id for t in self.merge(text)])
        return found

    def _word(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            if _SIMPLE.fullmatch(word) and "<|" not in word:
                pieces = (_PLAIN_PIECES if word.isascii() else _PIECES).findall(word.lower())
                found = self._piece(pieces[0]) if len(pieces) == 1 else b"".join(map(self._piece, pieces))
            else:
                found = self._packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        if len(self.words) >= CACHE_WORDS:
            self.older, self.words = self.words, {}
        self.words[word] = found
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids and the end id; a null text is empty."""
        parts, known = [], self.words.get
        for line in (text or "").split("\n"):
            parts += [known(w) or self._word(w) for w in line.split(" ") if w]
        parts.append(self._packed([END]))
        return np.frombuffer(b"".join(parts), self.dtype)


@lru_cache(maxsize=2)
def encoder(path: str | None = None) -> WordEncoder:
    """This worker's encoder for a vocabulary file, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path or tokenizer_path())


def in_parts(batches, most_bytes: int = 8 << 20):
    """Cut Arrow batches so that each holds few bytes, and at least one row."""
    for batch in batches:
        step = max(1, int(len(batch) * most_bytes / max(batch.nbytes, 1)))
        for i in range(0, len(batch), step):
            yield batch.slice(i, step)


def binary(arrays) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())
