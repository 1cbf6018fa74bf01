"""Table sinks: per-country Parquet tables, run logs and stored-country lookup.

Per-country tables are partitioned by ``country`` and written with dynamic
partition overwrite, so writing a country replaces only that country's folder
and a rerun after a stop never touches countries already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_by_country(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by country, replacing only the countries present."""
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("country")
     .format(fmt)
     .save(path))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows, e.g. one run-log row per model fit."""
    df.write.mode("append").format(fmt).save(path)


def stored_countries(spark: SparkSession, path: str) -> list[str]:
    """Countries that already have a folder in a per-country table.

    Reads the partition folders through the Hadoop file system, so it works on
    any storage Spark can write to.
    """
    return sorted(n.split("=", 1)[1] for n in list_names(spark, path) if n.startswith("country="))


def read_stored(spark: SparkSession, path: str, countries=None, fmt: str = "parquet", schema=None):
    """Read a per-country table back; the country filter prunes partitions.

    A table written without rows holds no file to take a schema from, so pass
    the ``schema`` of what was written.
    """
    reader = spark.read.format(fmt)
    df = (reader.schema(schema) if schema is not None else reader).load(path)
    if countries is not None:
        df = df.filter(df["country"].isin(list(countries)))
    return df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a commit record) through the Hadoop file system."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))
