"""Column helpers shared by the operators that stay inside Spark SQL."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case and all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def split_words(text: Column, gaps: str) -> Column:
    """The non-empty pieces of ``text`` between runs of characters that match ``gaps``; null texts have none.

    Splitting takes time in proportion to the text, while collecting matches copies the text for each of them.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gaps), "")


def packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that an operator needs, and all others in the struct ``document``, so that no name can clash."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in needed]
    return docs.select(*needed, (F.struct(*rest) if rest else F.lit(None)).alias("document"))


def originals(rows: DataFrame, docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, in their order, from ``rows`` that were packed from it."""
    held = rows.schema["document"].dataType
    inside = set(held.fieldNames()) if isinstance(held, StructType) else set()
    return [F.col(f"document.`{c}`" if c in inside else f"`{c}`").alias(c) for c in docs.columns]


def unpacked(rows: DataFrame, docs: DataFrame, result: Column, name: str) -> DataFrame:
    """The columns of ``docs``, and ``result`` as ``name``, in place of a column of that name if there is one."""
    kept = [column for column, c in zip(originals(rows, docs), docs.columns, strict=True) if c.lower() != name]
    return rows.select(*kept, result.alias(name))
