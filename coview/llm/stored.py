"""Intermediate tables in the cluster's shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coview.session import run_folder


class Work:
    """A fresh folder for one run; writing a table there and reading it back cuts the lineage."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = run_folder(spark, job)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
