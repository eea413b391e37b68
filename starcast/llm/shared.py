"""Durable intermediate tables of the jobs in this package."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from starcast.session import checkpoint_dir


def work_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or the warehouse where no such folder is set.

    Both are shared by the driver and all executors.
    """
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        return spark.conf.get("spark.sql.warehouse.dir")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, as a new Parquet table in the shared work folder.

    Later steps read the table, so neither a second use nor a lost executor
    repeats the work before it.  The folder is scratch space: its owner clears
    it when no job needs it any more.
    """
    spark = df.sparkSession
    path = os.path.join(work_folder(spark), f"starcast-{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
