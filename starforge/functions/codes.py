"""Scalar functions over codes and numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_to_long(c: Column | str) -> Column:
    """Truncate a double toward zero; NULL, NaN and out-of-range values give NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c).try_cast("long")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in every double column, keeping column order.

    ``nanvl`` makes shorter code than a condition for each column. Past a certain
    length the JVM doesn't compile the code of a stage, which then runs far slower.
    """
    return df.select(*[
        (F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name)
         if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name))
        for f in df.schema.fields
    ])


def number_text(c: Column | str) -> Column:
    """A finite double as decimal text; whole values lose their ``.0``."""
    c = _col(c)
    whole = F.floor(c).cast("long").cast("string")
    frac = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,10)").cast("string"), "0+$", ""), r"\.$", "")
    return F.when(c == F.floor(c), whole).otherwise(frac)
