"""Protection of personal data columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def encrypt_column(c: Column, key: bytes) -> Column:
    """AES-256-GCM encryption of a text column's UTF-8 bytes: 12-byte nonce,
    ciphertext, 16-byte tag. NULL stays NULL; each call draws a fresh nonce."""
    if len(key) != 32:
        raise ValueError("AES-256 needs a 32-byte key")
    return F.aes_encrypt(c, F.lit(key), F.lit("GCM"))


def decrypt_column(c: Column, key: bytes) -> Column:
    """Inverse of :func:`encrypt_column`, as text."""
    return F.aes_decrypt(c, F.lit(key), F.lit("GCM")).cast("string")


def protect_emails(raw: DataFrame, key: bytes) -> DataFrame:
    """Customer rows with the email replaced by its ciphertext ``email_enc``."""
    return raw.select("customer_id", "updated_at", encrypt_column(F.col("email"), key).alias("email_enc"))
