"""Tables written between the steps of a job.

A staged table cuts lineage: a lost executor costs a reread, not a recompute,
and Spark knows the table's true size when it picks a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.session import new_run_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back."""
    path = f"{new_run_dir(df.sparkSession, purpose)}/rows"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand Python workers at most ``rows`` texts at once.

    Spark's own limit suits short rows.  With whole texts, a batch and what is
    made of it fill hundreds of megabytes in every worker.  A lower limit in
    the session stays.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, str(rows))
