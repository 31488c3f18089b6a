"""Dropping copies of messages from a stream, with state that grows with gaps and not with messages.

The offsets seen so far are kept as intervals, by topic, partition and range of offsets.  Where
all messages have come, an interval covers the whole range, so a range takes as little
state as its gaps allow.  A late or re-landed message is compared with the intervals, however old.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from caseflow.session import ship_package

#: Offsets are dealt out by ranges of two to this power: one topic partition is the work of many tasks.
RANGE_BITS = 16
_STATE = T.StructType([T.StructField("starts", T.BinaryType()), T.StructField("ends", T.BinaryType())])


def add_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which ``offsets`` are new, and the intervals ``[start, end)`` after they are added.

    Of an offset that comes twice, the first is new.
    """
    inside = np.searchsorted(starts, offsets, "right") - 1
    new = (inside < 0) | (offsets >= (ends[inside] if len(ends) else 0))
    first = np.zeros(len(offsets), bool)
    first[np.unique(offsets, return_index=True)[1]] = True
    new &= first
    starts, ends = np.concatenate([starts, offsets[new]]), np.concatenate([ends, offsets[new] + 1])
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    begins = np.concatenate([[True], starts[1:] > ends[:-1]])[:len(starts)]
    return new, starts[begins], ends[np.concatenate([begins[1:], [True]])[:len(ends)]]


def _first_seen(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.frombuffer(part, np.int64) for part in state.get) if state.exists else (np.zeros(0, np.int64),) * 2
    for frame in frames:
        new, starts, ends = add_offsets(starts, ends, frame["offset"].to_numpy(np.int64))
        yield frame[new].drop(columns="offsets")
    state.update((starts.tobytes(), ends.tobytes()))


def first_seen(stream: DataFrame) -> DataFrame:
    """The rows of a stream with ``topic, partition, offset``, each message once."""
    ship_package(stream.sparkSession)
    keyed = stream.withColumn("offsets", F.shiftright("offset", RANGE_BITS))
    return keyed.groupBy("topic", "partition", "offsets").applyInPandasWithState(
        _first_seen, stream.schema, _STATE, "append", GroupStateTimeout.NoTimeout)
