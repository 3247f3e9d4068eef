"""Encryption at rest for customer phone numbers and email addresses."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aes_encrypt,
    coalesce,
    concat,
    lit,
    substr,
    substring,
    try_aes_decrypt,
)

# Spark redacts settings with "secret" in their name from its logs.
SECRET_SETTING = "spark.cohortlake.contacts.secret"
SECRET_VARIABLE = "COHORTLAKE_CONTACTS_SECRET"

CONTACT_COLUMNS = ("phone", "email")

_SALT_BYTES = 16


def get_configured_secret(spark: SparkSession) -> str | None:
    """Return the passphrase from the Spark config, falling back to the environment variable."""
    return spark.conf.get(SECRET_SETTING, None) or os.environ.get(SECRET_VARIABLE)


def require_secret(secret: str | None) -> str:
    """Return the passphrase, raising ``ValueError`` if it is missing or empty."""
    if not secret:
        raise ValueError(
            f"no passphrase for contacts; set {SECRET_SETTING} or {SECRET_VARIABLE}"
        )
    return secret


def encrypt_contacts(customers_df: DataFrame, secret: str) -> DataFrame:
    """Replace each contact column with an encrypted ``<name>_cipher`` column.

    AES-GCM's random nonce gives equal values different ciphertexts. Every call derives its key from a new random
    salt, which is prepended to each ciphertext, so no two tables share a key.
    """
    salt = secrets.token_bytes(_SALT_BYTES)
    key = _derive_key(customers_df.sparkSession, secret, salt)
    encrypted_columns = {
        f"{name}_cipher": concat(lit(salt), aes_encrypt(name, key))
        for name in CONTACT_COLUMNS
    }
    return customers_df.withColumns(encrypted_columns).drop(*CONTACT_COLUMNS)


def decrypt_contacts(encrypted_df: DataFrame, secret: str) -> DataFrame:
    """Add decrypted contact columns to the output of a single ``encrypt_contacts`` call; null if ``secret`` is wrong."""
    encrypted_columns = [f"{name}_cipher" for name in CONTACT_COLUMNS]
    salt_row = (
        encrypted_df.select(
            substring(coalesce(*encrypted_columns), 1, _SALT_BYTES).alias("salt")
        )
        .dropna()
        .first()
    )
    key = _derive_key(
        encrypted_df.sparkSession, secret, bytes(salt_row[0]) if salt_row else b""
    )
    decrypted_columns = (
        try_aes_decrypt(substr(name, lit(_SALT_BYTES + 1)), key).cast("string")
        for name in encrypted_columns
    )
    return encrypted_df.withColumns(dict(zip(CONTACT_COLUMNS, decrypted_columns)))


def _derive_key(spark: SparkSession, secret: str, salt: bytes) -> Column:
    """Derive the 256-bit key and return it as a scalar subquery; a literal would leak into query plans and event logs."""
    key = hashlib.pbkdf2_hmac("sha256", require_secret(secret).encode(), salt, 200_000)
    return spark.sql("values (:key)", args={"key": key}).scalar()
