"""AES encryption of text columns with Spark's built-in ``aes_encrypt``.

Two modes are offered:

* ``ECB`` with PKCS#7 padding is deterministic: equal plaintexts give equal
  ciphertexts, so encrypted columns stay joinable (pseudonymisation).
* ``GCM`` draws a fresh random 12-byte nonce per value and appends a 16-byte
  authentication tag, so equal plaintexts are not linkable.

The key reaches the executors as the result of a scalar subquery over a
one-row table (:func:`secret`).  Plans, ``explain`` output and event logs name
the subquery, never its value.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

VALID_KEY_BYTES = (16, 24, 32)


def check_key(key: bytes | str) -> bytes:
    """Return the key as bytes, failing unless it is 16, 24 or 32 bytes long."""
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) not in VALID_KEY_BYTES:
        raise ValueError(f"AES key must be 16, 24 or 32 bytes, got {len(raw)}")
    return raw


def secret(spark: SparkSession, key: bytes | str) -> Column:
    """The checked key as a column whose value no plan or log shows."""
    return spark.createDataFrame([(check_key(key),)], "k binary").scalar()


def base64_one_line(binary: Column) -> Column:
    """Standard Base64 with padding and no line breaks."""
    return F.regexp_replace(F.base64(binary), r"[\r\n]", "")


def encrypt_text(text: Column, key: Column, mode: str = "ECB") -> Column:
    """Base64 of AES over the text's UTF-8 bytes; NULL stays NULL.  ``key`` comes from :func:`secret`."""
    mode = mode.upper()
    padding = "PKCS" if mode == "ECB" else "DEFAULT"
    cipher = F.aes_encrypt(F.encode(text, "UTF-8"), key, F.lit(mode), F.lit(padding))
    return base64_one_line(cipher)


def decrypt_text(text: Column, key: Column, mode: str = "ECB") -> Column:
    """Inverse of :func:`encrypt_text`; NULL when the value does not decrypt."""
    mode = mode.upper()
    padding = "PKCS" if mode == "ECB" else "DEFAULT"
    plain = F.try_aes_decrypt(F.unbase64(text), key, F.lit(mode), F.lit(padding))
    return F.decode(plain, "UTF-8")
