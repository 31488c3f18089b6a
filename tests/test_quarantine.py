"""Accepted and rejected rows together give every input once."""

from caseflow.plans import reports, supply


def test_every_message_is_decoded_or_quarantined(spark, data_root, workdir):
    for job, table in ((reports.decoded_reports, "report_messages"), (supply.decoded_movements, "supply_messages")):
        target = f"{workdir}/{table}"
        good = job(spark, f"{data_root}/sf0.001", target).select("partition", "offset").collect()
        bad = spark.read.parquet(target).collect()
        every = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").select("partition", "offset").distinct().collect()
        assert bad and all(r.reason for r in bad)
        assert sorted([tuple(r) for r in good] + [(r.partition, r.offset) for r in bad]) == sorted(map(tuple, every))
