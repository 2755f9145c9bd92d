"""Where jobs keep the tables and progress they write.

Jobs that store tables (loads, upserts, streaming progress) write under a
shared folder the cluster names: ``spark.checkpoint.dir`` (the same place
``DataFrame.checkpoint`` uses), else the SQL warehouse folder.  Each run gets
its own sub-folder, so reruns never read a previous run's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: the checkpoint folder, else the warehouse."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of job ``label`` under the shared root."""
    return f"{shared_root(spark)}/orderstar/{label}/run-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared root and read it back.

    Used where one expensive intermediate (decoded messages) feeds several
    branches of a plan: the branches then scan the written table instead of
    each recomputing it, and the lineage is cut, so a lost executor costs a
    re-read rather than a re-decode.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label) + "/staged"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
