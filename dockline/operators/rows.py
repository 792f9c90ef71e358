"""Row selection that keeps expensive expressions evaluated once.

A plain ``where(flag)`` after a projection lets the optimizer push the filter
below that projection, substituting the flag's definition; when the flag is
derived from a parsed document or a split message, the parse then runs twice,
once in the filter and once in the projection.  Selecting through a generator
(``inline`` of a zero- or one-element array) keeps the projection intact: each
input row yields itself when the flag is true and nothing otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_if(df: DataFrame, flag, columns: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` where ``flag`` (a column name or expression) is true."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    columns = columns or df.columns
    fields = [F.col(f"`{c}`").alias(c) for c in columns]
    return df.select(F.inline(F.when(F.coalesce(flag, F.lit(False)),
                                     F.array(F.struct(*fields)))))


def drop_if(df: DataFrame, flag: Column | str, columns: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` where ``flag`` is not true."""
    flag = F.col(flag) if isinstance(flag, str) else flag
    return keep_if(df, ~F.coalesce(flag, F.lit(False)), columns)


def require(df: DataFrame, flag, message, columns: list[str] | None = None) -> DataFrame:
    """All rows of ``df``; one where ``flag`` is not true stops the job.

    The check decides how many rows there are, so a caller that reads few
    columns, or only counts, does not lose it.
    """
    flag = F.col(flag) if isinstance(flag, str) else flag
    columns = columns or df.columns
    row = F.array(F.struct(*[F.col(f"`{c}`").alias(c) for c in columns]))
    return df.select(F.inline(F.when(F.coalesce(flag, F.lit(False)), row).otherwise(F.raise_error(message))))
