"""Reading the standard tables and cutting lineage through written ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchyard.session import run_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """``<folder>/<table>.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later plans start from files that every executor can reach, so a lost
    executor costs only its own tasks, and nothing upstream runs twice.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def send_fewer_rows(spark: SparkSession, rows: int = 500) -> None:
    """Let tasks hand ``rows`` rows at a time to Python, unless the session has a
    number of its own. Ten thousand texts, Spark's default, take much memory
    in both processes at once."""
    name, default = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000"
    if spark.conf.get(name, default) == default:
        spark.conf.set(name, str(rows))
