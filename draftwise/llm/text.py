"""Reading the words of texts of any length."""

from __future__ import annotations

import re
from collections.abc import Iterator

# Words are runs of bytes other than these: blank, tab, line feed, vertical tab, form feed, carriage return.
SEPARATOR = re.compile(rb"[\x20\x09-\x0D]")


def word_runs(data: bytes, overlap: int = 0, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of ``data`` in lists of about ``size`` bytes, so a huge text never becomes one huge list.

    Each list starts with the last ``overlap`` words of what came before it,
    so sequences of ``overlap + 1`` words that cross a border are seen once.
    """
    start, before = 0, []
    while start < len(data):
        found = SEPARATOR.search(data, start + size)
        end = found.start() if found else len(data)
        words = before + data[start:end].split()
        yield words
        before = words[-overlap:] if overlap else []
        start = end


# For searches and word statistics: ASCII letters in lower case, digits and all bytes beyond ASCII stay; others part the terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def term_runs(text: bytes | None, overlap: int = 0) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in lists as ``word_runs`` gives them; a null text has none."""
    return word_runs((text or b"").translate(TERM_BYTES), overlap)
