"""Column encryption with Spark's built-in AES (JVM-side, no Python per row).

Values are stored as ``hex(iv):hex(ciphertext)``, AES-256-CBC with PKCS#7
padding and a fresh random IV per value, which standard tools decrypt.
The key is a caller-supplied 32-byte value with no default, and it never
becomes a literal or a setting, both of which Spark would log.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CIPHER_TEXT = r"^[0-9a-f]{32}:([0-9a-f]{32})+$"


def _check_key(key: bytes) -> bytes:
    if not isinstance(key, (bytes, bytearray)) or len(key) != 32:
        raise ValueError("AES-256 needs a 32-byte key")
    return bytes(key)


def _key_column(key: bytes) -> Column:
    """The key as a one-row subquery: plans, settings and event logs name its column but never hold its value."""
    spark = SparkSession.active()
    return spark.createDataFrame([(bytearray(_check_key(key)),)], "key binary").scalar()


def encrypt_text(col: str | Column, key: bytes) -> Column:
    """AES-256-CBC of the UTF-8 text with a random IV; NULL for NULL or ''."""
    c = F.col(col) if isinstance(col, str) else col
    # Spark's CBC mode draws a random IV and returns IV || ciphertext.
    sealed = F.lower(F.hex(F.aes_encrypt(c.cast("binary"), _key_column(key), F.lit("CBC"), F.lit("PKCS"))))
    # The sealed value is referenced once, so one IV serves both halves.
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(sealed, "^([0-9a-f]{32})", "$1:")
    )


def decrypt_text(col: str | Column, key: bytes) -> Column:
    """The inverse of ``encrypt_text``; any malformed value, bad padding or invalid UTF-8 gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    raw = F.unhex(F.regexp_replace(c, ":", ""))
    opened = F.try_aes_decrypt(raw, _key_column(key), F.lit("CBC"), F.lit("PKCS")).cast("string")
    return F.when(c.rlike(CIPHER_TEXT) & F.is_valid_utf8(opened), opened)
