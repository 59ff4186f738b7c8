"""Masking and pseudonymization functions for PII columns."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

REDACTED = "[redacted]"
_SHA256_BLOCK_SIZE = 64


def redact(value: Column) -> Column:
    """Replace the value with a fixed placeholder, hiding its length and whether it is null."""
    return F.lit(REDACTED)


def keep_last_four(value: Column) -> Column:
    """Mask all but the last four characters with ``*``."""
    return F.concat(F.repeat(F.lit("*"), F.length(value) - 4), F.right(value, F.lit(4)))


def pseudonymize(value: Column, secret: str) -> Column:
    """Return a deterministic pseudonym that cannot be recomputed without the secret.

    The pseudonym is the HMAC-SHA-256 (RFC 2104) of the value, keyed with the SHA-256 of the secret
    so that the secret itself never appears in a query plan. If the hex digest happens to contain
    the value, which is likely for short values, its digits are mapped to letters.
    """
    if not secret:
        raise ValueError("tokens need a secret")
    key = hashlib.sha256(secret.encode()).digest().ljust(_SHA256_BLOCK_SIZE, b"\0")
    inner_pad, outer_pad = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner_digest = F.unhex(F.sha2(F.concat(inner_pad, value.cast("binary")), 256))
    digest = F.sha2(F.concat(outer_pad, inner_digest), 256)
    alphabetic_digest = F.translate(digest, "0123456789", "ghijklmnop")
    return F.when(digest.contains(value), alphabetic_digest).otherwise(digest)
