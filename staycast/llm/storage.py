"""Intermediate tables in the shared work folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staycast.session import new_output_dir


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared work folder and read it back.

    With ``by``, rows lie in one folder per value of that column, and a filter on it reads only those.
    """
    spark: SparkSession = df.sparkSession
    path = new_output_dir(spark, name)
    (df.write.partitionBy(by) if by else df.write).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
