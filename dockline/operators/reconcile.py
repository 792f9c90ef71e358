"""Compare two collections of rows in which copies count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reconcile(expected: DataFrame, published: DataFrame, identity: list[str], groups: dict[str, Column]) -> DataFrame:
    """Count, per group, the rows of both sides and those without a counterpart.

    Rows correspond when they are equal in the ``identity`` columns, NULLs
    included.  Where one side has more copies than the other, the rest is
    ``missing`` or ``surplus``.  Each side is counted where it lies and shuffled
    once; the sides are never joined.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = expected.select(*identity, one.alias("e"), none.alias("p")).unionByName(published.select(*identity, none.alias("e"), one.alias("p")))
    copies = both.groupBy(*identity).agg(F.sum("e").alias("e"), F.sum("p").alias("p"))
    return copies.groupBy(*[c.alias(name) for name, c in groups.items()]).agg(
        F.sum("e").alias("expected"), F.sum("p").alias("published"),
        F.sum(F.greatest(F.col("e") - F.col("p"), none)).alias("missing"), F.sum(F.greatest(F.col("p") - F.col("e"), none)).alias("surplus"))
