"""Building small message tables in the topic envelope shape."""

from __future__ import annotations

import datetime as dt
import json
import struct

from caseflow.sources.tables import ENVELOPE

T0 = dt.datetime(2020, 4, 1, 2, 0, 0)


def key_bytes(k: int | None) -> bytes | None:
    return None if k is None else struct.pack(">i", k)


def value_bytes(v) -> bytes | None:
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, str):
        return v.encode("utf-8")
    return json.dumps(v, ensure_ascii=False).encode("utf-8")


def envelope(spark, rows, topic="relief_supply"):
    """rows: (partition, offset, value[, key[, seconds after T0]]) tuples."""
    out = []
    for r in rows:
        partition, offset, value = r[0], r[1], r[2]
        key = r[3] if len(r) > 3 else 0
        secs = r[4] if len(r) > 4 else offset
        out.append((key_bytes(key), value_bytes(value), topic, partition, offset, T0 + dt.timedelta(seconds=secs)))
    return spark.createDataFrame(out, ENVELOPE)
