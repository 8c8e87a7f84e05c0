"""Phone privacy jobs over the chat accounts: encrypt, decrypt, mask."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenflow.functions.crypto import decrypt_text, encrypt_text
from lumenflow.functions.text import mask_phone
from lumenflow.sources.tables import read_table


def encrypt_phones(spark: SparkSession, root: str, key: bytes) -> DataFrame:
    """Account phones as ``hex(iv):hex(ciphertext)``; NULL for NULL or ''."""
    accounts = read_table(spark, root, "chat_accounts")
    return accounts.select("id", encrypt_text("phone_number", key).alias("phone_cipher"))


def decrypt_ciphers(spark: SparkSession, ciphers: DataFrame, key: bytes) -> DataFrame:
    """Decrypt ``(id, phone_cipher)`` rows; any error gives NULL."""
    return ciphers.select("id", decrypt_text("phone_cipher", key).alias("phone_number"))


def mask_phones(spark: SparkSession, root: str) -> DataFrame:
    """Display form of account phones: seven bullets and the last four characters."""
    return read_table(spark, root, "chat_accounts").select("id", mask_phone("phone_number").alias("masked"))
