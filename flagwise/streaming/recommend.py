"""Score a stream of scoring requests into an append-only recommendations sink.

The stream reads request files as they land and hands each micro-batch to the same
stateless transform as the batch job. A request that was delivered before is skipped,
however late its copy or the request itself arrives: copies share ``request_id`` and
``received_at``, so each micro-batch looks its ids up among those handled earlier that
were received on the same dates.

Every micro-batch writes its recommendations, its rejections and its handled ids to
``batch_id=<n>`` folders of its own, with overwrite, and never looks at the ids it wrote
itself. A batch replayed after a failure at any point so replaces its own output, and
neither loses nor doubles a row. The ids lie in a few files sorted by date, so that a
lookup skips most of them, and their number doesn't grow with the dates of a batch.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from flagwise.models.ovo import OneVsOneModel
from flagwise.plans.serving import RECOMMENDATION_COLUMNS, recommend_requests

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def start_recommend_stream(
    spark: SparkSession,
    model: OneVsOneModel,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; recommendations go to ``<sink>/recommendations``, rejections to ``<sink>/rejected``."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    handled = jvm.org.apache.hadoop.fs.Path(os.path.join(sink_dir, "handled"))
    handled.getFileSystem(conf).mkdirs(handled)
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_requests(model, batch, batch_id, sink_dir)

    writer = reader.parquet(source_dir).writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def write_requests(model: OneVsOneModel, batch: DataFrame, batch_id: int, sink_dir: str) -> None:
    """Answer or reject the requests of one micro-batch that no earlier batch has handled."""
    # Streams run without adaptive execution, which makes every small output one file for each shuffle
    # partition. Plans that read the kept micro-batch can use it.
    batch.sparkSession.conf.set("spark.sql.adaptive.enabled", True)
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    received_on = F.to_date("received_at")
    dates = [r[0] for r in batch.select(received_on).distinct().collect()]
    handled = (
        batch.sparkSession.read.schema("request_id long, batch_id long, received_on date")
        .parquet(os.path.join(sink_dir, "handled"))
        .where(F.col("received_on").isin(dates) & (F.col("batch_id") != batch_id))
    )
    new = batch.dropDuplicates(["request_id"]).join(handled, "request_id", "left_anti")
    try:
        recs, rejected = recommend_requests(model, new)
        folder = f"batch_id={batch_id}"
        recs.select(*RECOMMENDATION_COLUMNS).write.mode("overwrite").parquet(os.path.join(sink_dir, "recommendations", folder))
        rejected.write.mode("overwrite").parquet(os.path.join(sink_dir, "rejected", folder))
        ids = new.select("request_id", received_on.alias("received_on"))
        ids.repartitionByRange("received_on").sortWithinPartitions("received_on").write.mode("overwrite").parquet(os.path.join(sink_dir, "handled", folder))
    finally:
        batch.unpersist()


def read_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The recommendations written so far (all micro-batches)."""
    return spark.read.parquet(os.path.join(sink_dir, "recommendations")).select(*RECOMMENDATION_COLUMNS)
