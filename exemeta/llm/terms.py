"""Words of UTF-8 text by a byte table: one pass lowers letters and blanks separators, one splits."""

from __future__ import annotations

from collections.abc import Iterator


def word_table(digits: bool) -> bytes:
    """Table for ``bytes.translate``: A-Z become a-z, and every ASCII byte that no word holds a blank.

    Words consist of letters and all non-ASCII characters, and of digits too if ``digits``.
    """
    return bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or (digits and 48 <= b <= 57) else 32
                 for b in range(256))


def word_lists(text: bytes, table: bytes, step: int = 4 << 20) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, as one list per ``step`` bytes, so that a huge text needs no huge list."""
    text, start = text.translate(table), 0
    while start < len(text):
        end = text.find(b" ", start + step)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end
