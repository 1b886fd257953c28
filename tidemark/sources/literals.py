"""Rows entered by hand as text, coerced to the types of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VarcharType

from tidemark.functions.columns import varchar_cut, varchar_fits


def _coerced(field: StructField) -> Column:
    """The literal as the column's type; NULL if it does not fit."""
    text = F.col(field.name)
    if isinstance(field.dataType, VarcharType):
        width = field.dataType.length
        return F.when(varchar_fits(text, width), varchar_cut(text, width))
    return text.try_cast(field.dataType)


def literal_rows(spark: SparkSession, rows: Sequence[Sequence[str | None]], schema: str) -> DataFrame:
    """``rows`` of text as a table with the columns of ``schema``.

    A date alone is its midnight as a timestamp, and spaces beyond the width
    of a ``VARCHAR`` column are cut.  A literal that does not fit its column
    raises ``ValueError``, which names all such literals; nothing is returned
    then.  None stays NULL."""
    columns = StructType.fromDDL(schema)
    text = spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"`{c.name}` string" for c in columns))
    wrong = text.select(F.explode(F.array(*[
        F.when(F.col(c.name).isNotNull() & _coerced(c).isNull(),
               F.concat(F.lit(f"{c.name} = "), F.col(c.name))) for c in columns])).alias("literal")).where("literal is not null")
    if found := sorted(r.literal for r in wrong.collect()):  # no more than the caller passed
        raise ValueError(f"these literals do not fit their columns: {'; '.join(found)}")
    return text.select(*[_coerced(c).alias(c.name) for c in columns])
