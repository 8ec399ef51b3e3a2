"""Pseudonyms and column encryption.

Both are deterministic on purpose so that the output stays joinable: equal
inputs give equal outputs. That also means they reveal equality, and the
pseudonym is unsalted, so short identifiers can be guessed by enumeration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mdflow.functions._util import ColumnOrName
from mdflow.functions.text import blank_to_null

_ZERO_IV = bytes(16)


def stable_id(s: ColumnOrName) -> Column:
    """SHA-1 of the UTF-8 bytes as 40 upper-case hexadecimal digits."""
    v = blank_to_null(s)
    return F.upper(F.sha1(F.encode(v, "UTF-8")))


def _key(key: bytes) -> Column:
    if len(key) not in (16, 24, 32):
        raise ValueError("AES key must be 16, 24 or 32 bytes")
    return F.lit(bytearray(key))


def encrypt_deterministic(s: ColumnOrName, key: bytes, utf8: bool = True) -> Column:
    """AES in CBC mode with PKCS5 padding and an all-zero IV, IV not stored.

    Text is encrypted as its UTF-8 bytes (empty text counts as NULL); with
    ``utf8=False`` the input is a binary column. Output length is
    16 * (floor(bytes / 16) + 1).
    """
    plain = F.encode(blank_to_null(s), "UTF-8") if utf8 else (F.col(s) if isinstance(s, str) else s)
    enc = F.aes_encrypt(plain, _key(key), F.lit("CBC"), F.lit("PKCS"), F.lit(bytearray(_ZERO_IV)))
    # Spark puts the IV in front of the cipher text; the fixed IV is implied instead.
    return F.substring(enc, 17, 1 << 30)


def decrypt_deterministic(b: ColumnOrName, key: bytes, utf8: bool = True) -> Column:
    """Inverse of :func:`encrypt_deterministic`: UTF-8 text, or bytes with ``utf8=False``."""
    col = F.col(b) if isinstance(b, str) else b
    full = F.concat(F.lit(bytearray(_ZERO_IV)), col)
    plain = F.aes_decrypt(full, _key(key), F.lit("CBC"), F.lit("PKCS"))
    return F.decode(plain, "UTF-8") if utf8 else plain
