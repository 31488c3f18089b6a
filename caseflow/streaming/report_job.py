"""The report job: one streaming query keeps every report table current.

Each micro-batch is decoded once and persisted, then:

1. undecodable messages go to a rejects table keyed by (partition, offset);
2. province, city and history-day rows are merged into three snapshot tables
   by latest offset (keys (datetime, locationId), (datetime,
   provinceShortName, cityName) and (locationId, dateId));
3. only the dates and days the batch touched are recomputed from those tables
   and upserted into the national summary, the national trend and the
   imported totals; the imported ranking is re-emitted whole; the city report of
   one province is upserted from the merged city rows;
4. the next offset of every partition seen is saved, after the tables;
5. the versions that all tables have now are recorded as one, and only those are read from outside.
   So no table is ever seen newer than another, not even after a crash between two writes.

Every step writes absolute values keyed by their table key, so a replayed batch
or a restart from the checkpoint leaves the same tables.  There is no
watermark: a late, re-sent crawl updates its own date however old.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.operators import offsets as off
from caseflow.operators import reports as rp
from caseflow.operators.sequence import latest_by_key
from caseflow.sources.keyed_table import KeyedTable
from caseflow.sources.tables import OFFSETS
from caseflow.streaming.tables import merge_latest, semi_join, touched

ALL_REPORTS = frozenset({"province", "city", "history", "summary", "trend", "imported", "ranking", "city_report"})

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()


def _schema(fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


_COUNTER_FIELDS = [(c, _L) for c in rp.COUNTERS]
_ORDER_FIELDS = [("offset", _L), ("partition", _I)]
SCHEMAS = {
    "province_snapshot": _schema([("datetime", _S), ("locationId", _I), ("provinceShortName", _S),
                                  *_COUNTER_FIELDS, *_ORDER_FIELDS]),
    "city_snapshot_all": _schema([("datetime", _S), ("provinceShortName", _S), ("cityName", _S), ("pid", _I),
                                  ("locationId", _I), *_COUNTER_FIELDS, *_ORDER_FIELDS]),
    "province_history": _schema([("locationId", _I), ("dateId", _S), ("provinceShortName", _S),
                                 *[(v, _L) for v in rp.DAY_VALUES], *_ORDER_FIELDS]),
    "national_summary": _schema([("datetime", _S), *_COUNTER_FIELDS]),
    "national_trend": _schema([("dateId", _S)] + [(c, _L) for c in
                              ["confirmedIncr", "confirmedCount", "suspectedCountIncr", "suspectedCount",
                               "curedCount", "deadCount"]]),
    "imported_totals": _schema([("datetime", _S), ("provinceShortName", _S), ("pid", _I), ("confirmedCount", _L)]),
    "imported_ranking": _schema([("rank", _L), ("datetime", _S), ("provinceShortName", _S), ("pid", _I),
                                 ("confirmedCount", _L)]),
    "city_snapshot": _schema([("datetime", _S), ("provinceShortName", _S), ("cityName", _S), ("locationId", _I),
                              *_COUNTER_FIELDS]),
    "report_rejects": _schema([("partition", _I), ("offset", _L), ("reason", _S), ("timestamp", T.TimestampType())]),
    "offsets": OFFSETS,
}
KEYS = {
    "province_snapshot": ["datetime", "locationId"],
    "city_snapshot_all": ["datetime", "provinceShortName", "cityName"],
    "province_history": ["locationId", "dateId"],
    "national_summary": ["datetime"],
    "national_trend": ["dateId"],
    "imported_totals": ["datetime", "provinceShortName", "pid"],
    "imported_ranking": ["datetime", "provinceShortName", "pid"],
    "city_snapshot": ["datetime", "provinceShortName", "cityName"],
    "report_rejects": ["partition", "offset"],
    "offsets": off.OFFSET_KEYS,
}


#: Parts of the tables that a batch rewrites: its crawl dates, and the ranges of offsets it has rejects in.
PARTITIONS = {"province_snapshot": "datetime", "city_snapshot_all": "datetime", "report_rejects": "shiftright(offset, 20)"}
#: Tables that the console shows.
PRINTED = {"national_summary", "province_snapshot", "national_trend", "imported_ranking", "city_snapshot"}
_VERSIONS = _schema([("table", _S), ("version", _L)])


class ReportTables:
    """The keyed tables of the report job, below one folder; they change together, once a batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.tables = {name: KeyedTable(spark, f"{self.root}/{name}", KEYS[name], SCHEMAS[name],
                                        F.expr(PARTITIONS[name]) if name in PARTITIONS else None) for name in SCHEMAS}
        self._released = KeyedTable(spark, f"{self.root}/released", ["table"], _VERSIONS)

    def __getitem__(self, name: str) -> KeyedTable:
        """The table as the job writes it, with what a batch has not released yet."""
        return self.tables[name]

    def release(self) -> None:
        """Let readers see the tables as they are now."""
        versions = [(name, table.current_version()) for name, table in self.tables.items()]
        self._released.replace(self.spark.createDataFrame(versions, _VERSIONS).coalesce(1))

    def read_all(self) -> dict[str, DataFrame]:
        """All tables after the same batch."""
        versions = {row["table"]: row["version"] for row in self._released.read().collect()}
        return {name: table.read(as_of=versions.get(name, 0)) for name, table in self.tables.items()}

    def read(self, name: str) -> DataFrame:
        """One table after the newest batch that all of them have."""
        return self.read_all()[name]


#: What the console shows of each report after a batch: all rows, those that are new or changed, or those with a new key.
OUTPUT_MODES = ("complete", "update", "append")


class ReportBatchWriter:
    """``foreachBatch`` body of the report job.

    ``output_mode`` chooses what is printed on the console; the tables are the same in each mode.
    """

    def __init__(self, tables: ReportTables, reports: Iterable[str] = ALL_REPORTS,
                 province: str = rp.DEFAULT_PROVINCE, marker: str = rp.IMPORTED_MARKER,
                 group: str = "report-board", console: bool = False, output_mode: str = "complete"):
        if output_mode not in OUTPUT_MODES:
            raise ValueError(f"output_mode must be one of {', '.join(OUTPUT_MODES)}, not {output_mode!r}")
        self.t = tables
        self.reports = frozenset(reports)
        self.province = province
        self.marker = marker
        self.group = group
        self.console = console
        self.output_mode = output_mode

    def _wants(self, *names: str) -> bool:
        return any(n in self.reports for n in names)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        before = self.t.read_all() if self.console and self.output_mode != "complete" else None
        classified = rp.classify_reports(batch).persist()
        self._held = [classified]
        try:
            self._apply(classified, batch)
        finally:
            for df in self._held:
                df.unpersist()
        if self.console:
            self._print(before)

    def _print(self, before: dict[str, DataFrame] | None) -> None:
        """Print the reports, or how they differ from ``before``."""
        for name, df in self.t.read_all().items():
            if name not in PRINTED:
                continue
            if before:
                df = df.alias("now").join(before[name].alias("before"), [
                    F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}"))
                    for c in (KEYS[name] if self.output_mode == "append" else df.columns)], "left_anti")
            print(f"-- {name}")
            print(*df.columns, sep=" | ")
            # fetched one partition at a time, so that a report of any length is printed in full
            for row in (df.orderBy("rank") if name == "imported_ranking" else df).toLocalIterator():
                print(*row, sep=" | ")

    def _newest(self, table: str, rows: DataFrame) -> DataFrame:
        """The batch's newest row for each key of a table, held until the batch ends.

        Merging them and finding what they touch reads them many times; they are few, and costly to work out.
        """
        newest = latest_by_key(rows, KEYS[table], rp.LATEST).persist()
        self._held.append(newest)
        return newest

    def _apply(self, classified: DataFrame, batch: DataFrame) -> None:
        t = self.t
        t["report_rejects"].upsert(
            rp.distinct_messages(classified.where(F.col("reason").isNotNull()))
              .select("partition", "offset", "reason", "timestamp"))
        decoded = classified.where(F.col("reason").isNull())
        provinces = rp.province_reports(decoded)
        cities = rp.city_reports(decoded)

        if self._wants("province", "summary"):
            new_p = self._newest("province_snapshot", provinces.select(
                "datetime", "locationId", "provinceShortName", *rp.COUNTERS, *rp.LATEST))
            merge_latest(t["province_snapshot"], new_p, rp.LATEST)
            if self._wants("summary"):
                dates = touched(new_p, ["datetime"])
                snap = semi_join(t["province_snapshot"].read_near(dates), dates, ["datetime"])
                t["national_summary"].upsert(rp.national_summary(snap))

        if self._wants("history", "trend"):
            days = self._newest("province_history", rp.explode_history(provinces))
            merge_latest(t["province_history"], days, rp.LATEST)
            if self._wants("trend"):
                day_ids = touched(days, ["dateId"])
                kept = semi_join(t["province_history"].read(), day_ids, ["dateId"])
                t["national_trend"].upsert(rp.national_trend(kept))

        if self._wants("city", "imported", "ranking", "city_report"):
            new_c = self._newest("city_snapshot_all", cities.where(F.col("cityName").isNotNull()).select(
                "datetime", "provinceShortName", "cityName", "pid", "locationId", *rp.COUNTERS, *rp.LATEST))
            merged = merge_latest(t["city_snapshot_all"], new_c, rp.LATEST)
            if self._wants("city_report"):
                t["city_snapshot"].upsert(
                    merged.where(F.col("provinceShortName") == F.lit(self.province)).drop(*rp.LATEST))
            if self._wants("imported", "ranking"):
                dates = touched(rp.imported_cities(new_c, self.marker), ["datetime"])
                imported = rp.imported_cities(semi_join(t["city_snapshot_all"].read_near(dates), dates, ["datetime"]),
                                              self.marker)
                t["imported_totals"].upsert(rp.imported_totals(imported))
                if self._wants("ranking"):
                    t["imported_ranking"].replace(rp.imported_ranking(t["imported_totals"].read()))

        seen = off.next_offsets(batch, self.group)
        stored = t["offsets"].read()
        prior = semi_join(stored, seen.select(*off.OFFSET_KEYS), off.OFFSET_KEYS)
        t["offsets"].upsert(seen.unionByName(prior).groupBy(*off.OFFSET_KEYS).agg(F.max("offset").alias("offset")))
        t.release()


def start_report_job(spark: SparkSession, stream: DataFrame, tables: ReportTables, checkpoint: str,
                     reports: Iterable[str] = ALL_REPORTS, trigger: dict | None = None,
                     console: bool = False, **kwargs):
    """Start the report query over an envelope stream; returns the StreamingQuery."""
    writer = ReportBatchWriter(tables, reports, console=console, **kwargs)
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"processingTime": "0 seconds"}))
    return w.start()
