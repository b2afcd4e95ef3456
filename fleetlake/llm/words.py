"""Words of UTF-8 texts, with A-Z in lower case.

Texts reach these helpers as bytes: in UTF-8 every byte of a character beyond
ASCII is 128 or more, so byte rules for ASCII separators hold for characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes(
    byte if byte in _KEPT or byte >= 128 else byte + 32 if 65 <= byte <= 90 else 32
    for byte in range(256)
)


def utf8(column: str) -> Column:
    """A text column as bytes, as the scanning functions take it."""
    return F.col(column).cast("binary")


def letter_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII; null has none."""
    return text.translate(_FOLD).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of anything but ASCII white space; null has none."""
    return text.lower().split() if text else []
