"""Merging a batch of newer rows into a keyed snapshot table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseflow.operators.sequence import latest_by_key
from caseflow.sources.keyed_table import KeyedTable


def touched(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).distinct()


def semi_join(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = [df[k].eqNullSafe(keys_df[k]) for k in keys]
    return df.join(keys_df, cond, "left_semi")


def merge_latest(table: KeyedTable, new_rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Keep, per key, whichever of the stored and the new rows is newest by ``order``.

    Only keys present in ``new_rows`` are rewritten; replaying the same rows
    changes nothing.  Returns the rows that were upserted.
    """
    keys = table.keys
    new_latest = latest_by_key(new_rows, keys, order)
    old = semi_join(table.read_near(new_latest), touched(new_latest, keys), keys)
    updates = latest_by_key(old.unionByName(new_latest.select(*old.columns)), keys, order)
    table.upsert(updates)
    return updates
