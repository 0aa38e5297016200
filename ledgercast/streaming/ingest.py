"""Continuous ingest of uploaded CSV lines with validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgercast.sources import uploads as up
from ledgercast.sources.tables import UPLOAD_COLUMNS, ddl


def start_upload_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int = 1000, available_now: bool = True) -> StreamingQuery:
    """Stream Parquet files of upload lines from ``source_dir`` into valid and quarantine tables.

    Each micro-batch first stores its header lines, then classifies its data
    lines against every header seen so far (a file's header arrives before
    its lines), and writes ``valid/batch=<id>`` and ``quarantine/batch=<id>``.
    A batch replayed after a failure rewrites the same folders, so every
    line lands exactly once.
    """
    stream = (spark.readStream.schema(ddl(UPLOAD_COLUMNS))
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.where(F.col("line_no") == 1).write.mode("overwrite").parquet(
            f"{out_dir}/headers/batch={batch_id}")
        seen = session.read.parquet(f"{out_dir}/headers").where(F.col("batch") <= batch_id).drop("batch")
        classified = up.classify_lines(batch, seen).persist()
        up.valid_lines(classified).write.mode("overwrite").parquet(f"{out_dir}/valid/batch={batch_id}")
        up.quarantined_lines(classified).write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/batch={batch_id}")
        classified.unpersist()

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str, table: str = "valid") -> DataFrame:
    """The valid (or quarantine) rows written so far, without the batch column."""
    return spark.read.parquet(f"{out_dir}/{table}").drop("batch")
