"""Stored Parquet tables: create-if-absent with a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Create an empty typed Parquet table at ``path`` unless one exists; return it."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schema).parquet(path)
