"""Keep a clean training table from a stream of uploaded indicator files.

A file whose text was uploaded before adds nothing. "Before" means an earlier change time, then a
smaller id, whatever the order in which the stream delivers the files. So each batch writes the rows
of every file that is first among those known so far, and notes all files with a hash of their text
in a ledger. Reading the table keeps, for each text, the rows of the file that is first by now.

Every batch writes to ``batch_id=<n>`` folders of its own, with overwrite, and looks only at what
other batches wrote. A batch replayed after a stop at any point so replaces its own output.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flagwise.functions.numbers import is_decimal
from flagwise.functions.schema import FEATURES, LABEL_COLUMN, LABEL_NAMES, LABELS
from flagwise.sources.csv_text import csv_named, data_rows

UPLOAD_SCHEMA = "file_id long, tree string, path string, modified_at timestamp, body string"
LEDGER_SCHEMA = "file_id long, path string, modified_at timestamp, content string, batch_id long"
INGESTED_COLUMNS = ["file_id", "path", "line", *FEATURES, *LABELS]


def file_order() -> Column:
    """Files in the order in which they count."""
    return F.struct("modified_at", "file_id")


def start_ingest_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, tree: str = "indicators", files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the stream of Parquet files of uploads under ``source_dir``; everything it keeps goes to ``table_dir``."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    ledger = jvm.org.apache.hadoop.fs.Path(os.path.join(table_dir, "ledger"))
    ledger.getFileSystem(conf).mkdirs(ledger)
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    uploads = reader.parquet(source_dir).where((F.col("tree") == tree) & csv_named(F.col("path")))
    writer = uploads.writeStream.foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, table_dir)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Write the rows of the batch's new texts, its invalid lines, and all of its files to the ledger."""
    # A file delivered twice is one file.
    files = batch.dropDuplicates(["file_id"]).withColumn("content", F.sha2(F.coalesce("body", F.lit("")), 256))
    known = _ledger(batch.sparkSession, table_dir).where(F.col("batch_id") != batch_id)
    earliest = known.groupBy("content").agg(F.min(file_order()).alias("_known"))
    place = F.row_number().over(Window.partitionBy("content").orderBy("modified_at", "file_id"))
    # Copies of one text are few beside its rows, and only their ids and times are sorted.
    first = files.select("file_id", "content", "modified_at").withColumn("_place", place).where("_place = 1")
    new = first.join(earliest, "content", "left").where(F.col("_known").isNull() | (file_order() < F.col("_known"))).select("file_id")
    lines = checked_lines(files.join(new, "file_id", "left_semi")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        folder = f"batch_id={batch_id}"
        lines.where(F.col("reason").isNull()).select(*INGESTED_COLUMNS).write.mode("overwrite").parquet(os.path.join(table_dir, "rows", folder))
        lines.where(F.col("reason").isNotNull()).select("file_id", "path", "line", "reason").write.mode("overwrite").parquet(os.path.join(table_dir, "quarantine", folder))
        # The ledger comes last: what it names has been written.
        files.select("file_id", "path", "modified_at", "content").write.mode("overwrite").parquet(os.path.join(table_dir, "ledger", folder))
    finally:
        lines.unpersist()


def checked_lines(files: DataFrame) -> DataFrame:
    """Each file's data lines as typed rows with the first ``reason`` against them, null for a valid line."""
    cells = data_rows(files, [*FEATURES, *LABEL_NAMES], keep=["file_id", "path"])
    reason = F.coalesce(
        *[F.when(~F.coalesce(is_decimal(F.col(f)), F.lit(False)), F.lit(f"{f} is not a number")) for f in FEATURES],
        *[F.when(~F.coalesce(F.col(f"`{n}`").isin("0", "1"), F.lit(False)), F.lit(f"{n} is not 0 or 1")) for n in LABEL_NAMES],
    )
    return cells.select(
        "file_id",
        "path",
        "line",
        *[F.col(f).try_cast("double").alias(f) for f in FEATURES],
        *[F.col(f"`{n}`").try_cast("int").alias(LABEL_COLUMN[n]) for n in LABEL_NAMES],
        reason.alias("reason"),
    )


def _ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(os.path.join(table_dir, "ledger"))


def _counted(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each text, the file that counts."""
    return _ledger(spark, table_dir).groupBy("content").agg(F.min_by("file_id", file_order()).alias("file_id"))


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The training table: valid rows of all files so far, each text counted once."""
    rows = spark.read.parquet(os.path.join(table_dir, "rows"))
    return rows.join(_counted(spark, table_dir), "file_id", "left_semi").select(*INGESTED_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Invalid lines of the files that count, each with its first fault."""
    lines = spark.read.parquet(os.path.join(table_dir, "quarantine"))
    return lines.join(_counted(spark, table_dir), "file_id", "left_semi").select("file_id", "path", "line", "reason")


def read_reuploads(spark: SparkSession, table_dir: str) -> DataFrame:
    """Files that add nothing, each with the file that holds the same text."""
    counted = _counted(spark, table_dir).withColumnRenamed("file_id", "same_as")
    return _ledger(spark, table_dir).join(counted, "content").where("file_id != same_as").select("file_id", "path", "same_as")
