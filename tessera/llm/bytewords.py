"""Words of texts as bytes: runs of ASCII letters, digits and all other characters beyond ASCII."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes handled at a time; the next blank ends a piece.
PIECE = 1 << 20

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
#: A-Z become a-z, and every byte that belongs to no word becomes a blank.
_FOLD = bytes(b if b in _KEPT else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def word_pieces(text: str | None) -> Iterator[bytes]:
    """The whole text in pieces of lower-case words with blanks between them; nothing for NULL or empty text."""
    data, at = (text or "").encode("utf-8", "replace").translate(_FOLD), 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end]
        at = end
