"""Intermediate tables of one run, kept as Parquet in the session's shared checkpoint folder.

Writing a table cuts its lineage: an executor lost later costs a re-read, never a
recomputation, and row ids taken from the written table stay the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagwise.session import new_work_dir


class Scratch:
    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._root = new_work_dir(spark, name)
        self._made: dict[int, str] = {}
        self._count = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it read back."""
        self._count += 1
        path = f"{self._root}/{self._count:03d}-{name}"
        df.write.parquet(path)
        saved = self._spark.read.schema(df.schema).parquet(path)
        self._made[id(saved)] = path
        return saved

    def drop(self, saved: DataFrame) -> None:
        """Delete a table that this object wrote and nothing reads any more."""
        jvm = self._spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._made.pop(id(saved)))
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
