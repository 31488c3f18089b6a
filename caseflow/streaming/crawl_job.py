"""The crawl job: every newly landed feed page is published to the report topic.

Each micro-batch of pages becomes messages as in the batch job: keyed and routed by province,
its cities before the province.  A batch is written to the topic once, however often it is
replayed, and its offsets go on from those of the batches before it, so a restart neither loses
nor repeats a message.  Pages and provinces that send nothing are kept with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.operators import ingest as ig
from caseflow.operators import reports as rp
from caseflow.sources.batch_log import BatchLog
from caseflow.sources.tables import ENVELOPE

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_TYPES = ({name: _S for name in ("kind", "datetime", "provinceName", "provinceShortName", "cityName")}
          | {name: _L for name in ("page_id", *rp.COUNTERS)})
#: The topic's rows, with what each message was made of beside it.
MESSAGES = T.StructType([*ENVELOPE.fields, *[T.StructField(name, _TYPES.get(name, _I)) for name in ig.MESSAGE_COLUMNS if name != "partition"]])


def _schema(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


class CrawlTopic:
    """The report topic that the crawl writes, and what it left out, below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        root = root.rstrip("/")
        self.messages = BatchLog(spark, f"{root}/outbreak_reports", MESSAGES)
        self.rejects = {
            "pages": BatchLog(spark, f"{root}/rejects/pages", _schema(page_id=_L, fetched_at=T.TimestampType(), reason=_S)),
            "histories": BatchLog(spark, f"{root}/rejects/histories", _schema(page_id=_L, position=_I, locationId=_I, url=_S, reason=_S)),
            "unkeyed": BatchLog(spark, f"{root}/rejects/unkeyed", _schema(page_id=_L, position=_I, city_position=_I, reason=_S))}


class CrawlBatchWriter:
    """``foreachBatch`` body of the crawl job; ``responses`` holds the histories fetched for the pages."""

    def __init__(self, topic: CrawlTopic, responses: DataFrame, n: int = 3):
        self.topic, self.responses, self.n = topic, responses, n

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        payloads = ig.extract_embedded_json(pages).persist()
        try:
            own = self.responses.join(payloads.select("page_id"), "page_id", "left_semi")
            rows, rejects = ig.crawl(payloads, own, self.n)
            for name, rejected in rejects.items():
                self.topic.rejects[name].write(batch_id, rejected)
            last = self.topic.messages.read(before=batch_id).agg(F.max("offset")).first()[0]
            messages = ig.encode_messages(ig.in_send_order(rows), first_offset=0 if last is None else last + 1, keep=ig.MESSAGE_COLUMNS)
            self.topic.messages.write(batch_id, messages)
        finally:
            payloads.unpersist()


def start_crawl_job(pages: DataFrame, responses: DataFrame, topic: CrawlTopic, checkpoint: str, n: int = 3, trigger: dict | None = None):
    """Start publishing a stream of landed pages; returns the StreamingQuery.  A page must land once."""
    return (pages.writeStream.foreachBatch(CrawlBatchWriter(topic, responses, n)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"})).start())
