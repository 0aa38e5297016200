"""Streaming jobs on small built inputs: copies across batches, a stop and a restart."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from ledgercast.sources.tables import LEDGER_COLUMNS, UPLOAD_COLUMNS, ddl
from ledgercast.streaming import  ingest


def folders(tmp_path):
    root = str(tmp_path / uuid.uuid4().hex[:8])
    return {k: os.path.join(root, k) for k in ("landing", "out", "checkpoint")}


def ledger_rows(spark, rows):
    """Made-up ledger rows for the test: (entry_id, user, date, type, amount, hour of arrival)."""
    out = [(e, u, dt.date.fromisoformat(d), t, a, None, "training", "training",
            dt.datetime(2016, 3, 1) + dt.timedelta(hours=h)) for e, u, d, t, a, h in rows]
    df = spark.createDataFrame(out, ddl({**LEDGER_COLUMNS, "amount": "string"}))
    return df.withColumn("amount", F.col("amount").cast("decimal(18,2)"))


FIRST = [(1, "a", "2016-02-03", "SAL", "100.00", 1), (2, "a", "2016-02-04", "PUR", "30.00", 2),
         (3, "b", "2016-02-05", "PUR", "5.00", 3)]
SECOND = [(2, "a", "2016-02-04", "PUR", "30.00", 2), (4, "a", "2016-01-20", "SAL", "50.00", 4),
          (5, "b", "2016-02-06", "ZZZ", "7.00", 5)]


def run_twice(spark, f, start):
    ledger_rows(spark, FIRST).coalesce(1).write.mode("append").parquet(f["landing"])
    start().awaitTermination()
    ledger_rows(spark, SECOND).coalesce(1).write.mode("append").parquet(f["landing"])
    start().awaitTermination()


def test_upload_stream_uses_headers_from_earlier_batches(spark, tmp_path):
    f = folders(tmp_path)
    # Made-up upload lines for the test: the header arrives in the first batch only.
    first = [(1, "x.csv", 1, "entry_id,user_id,transaction_date,transaction_type,amount,mcc_group"),
             (2, "x.csv", 2, "7,u,2016-02-01,PUR,1.50,")]
    second = [(3, "x.csv", 3, "8,u,2016-02-02,PUR,2.50,3"), (4, "x.csv", 4, "9,,2016-02-02,PUR,2.50,3")]

    def frame(rows):
        return spark.createDataFrame([(i, n, k, dt.datetime(2016, 3, 1), s) for i, n, k, s in rows],
                                     ddl(UPLOAD_COLUMNS))

    frame(first).coalesce(1).write.mode("append").parquet(f["landing"])
    ingest.start_upload_ingest(spark, f["landing"], f["out"], f["checkpoint"]).awaitTermination()
    frame(second).coalesce(1).write.mode("append").parquet(f["landing"])
    ingest.start_upload_ingest(spark, f["landing"], f["out"], f["checkpoint"]).awaitTermination()
    assert sorted(r.entry_id for r in ingest.read_ingested(spark, f["out"]).collect()) == [7, 8]
    assert [r.line_id for r in ingest.read_ingested(spark, f["out"], "quarantine").collect()] == [4]
