"""Readers for the input tables.

Tables are Parquet files named ``<table>.parquet`` below a data folder. The
reader applies the explicit schema, so column pruning and filter pushdown reach
the Parquet scan unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from staycast.operators.conform import snake_case_columns
from staycast.sources.records import largest_file, records
from staycast.sources.schemas import TABLES

# A larger delimited file is read by several tasks.
BYTES_PER_TASK = 128 * 1024**2


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def _typed(text: Column, kind: DataType) -> Column:
    """Text as a value of ``kind``, null where it is none; whole numbers may be written as 3.0."""
    if isinstance(kind, StringType):
        return text
    value = text.try_cast(kind)
    if isinstance(kind, IntegralType):
        number = text.try_cast("double")
        value = F.coalesce(value, F.when(number == F.floor(number), number.try_cast(kind)))
    return value


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read headered CSV or TSV exports with an explicit schema.

    Text may stand in quotes, and quoted text may hold separators, doubled quotes
    and line breaks; every value comes back as it was, with its white space and
    letter case. Empty fields are null, and so are columns that the file lacks and
    values that do not fit their type. Header names are matched without regard to
    case, spaces or dashes, so "Booking ID" is booking_id. A saved row index or
    another extra column is left out wherever it stands.

    ``path`` may be a folder of several files. Each is read by one task, as a record
    may span lines, unless one is larger than ``BYTES_PER_TASK``: then many tasks
    read the lines of all files and put the records together. Separators of several
    characters and folders named like ``country=DE`` always take one task per file.
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": True, "lineSep": "\n", "mode": "PERMISSIVE"}
    df = spark.read.options(header=True, **options).csv(path)
    if len(sep) == 1 and spark.read.text(path).columns == ["value"] and largest_file(spark, path) > BYTES_PER_TASK:
        fields = ", ".join(f"c{i} string" for i in range(len(df.columns)))
        values = records(spark, path, sep).select(F.from_csv("record", fields, options).alias("values"))
        df = values.select(*[F.col(f"values.c{i}").alias(name) for i, name in enumerate(df.columns)])
    df = snake_case_columns(df)
    return df.select(*[(_typed(F.col(f"`{f.name}`"), f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType))
                       .alias(f.name) for f in schema.fields])


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
