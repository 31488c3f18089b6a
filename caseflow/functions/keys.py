"""Message keys: 4-byte big-endian signed integers, and partition routing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_int_key(key: Column) -> Column:
    """Signed 32-bit value of a 4-byte big-endian key; null for null or other lengths."""
    unsigned = F.conv(F.hex(key), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2 ** 31), unsigned - F.lit(2 ** 32)).otherwise(unsigned)
    return F.when(F.octet_length(key) == 4, signed.cast("int"))


def encode_int_key(value: Column) -> Column:
    """4-byte big-endian bytes of a 32-bit integer (two's complement); null stays null."""
    masked = value.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.unhex(F.lpad(F.hex(masked), 8, "0"))


def route(key_value: Column, n: int | Column) -> Column:
    """Non-negative remainder of the key by ``n``: a key always maps to the same partition."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(key_value, n_col).cast("int")
