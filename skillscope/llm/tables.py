"""Reading the corpus tables and storing intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.sources.versioned import job_dir


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder, by any path that Spark reads."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the session's shared checkpoint
    folder and read it back. Later steps then neither repeat the work nor
    depend on the executors that did it."""
    path = job_dir(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(table: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Let joins copy a stored table of a few numbers a row to every executor while
    it has at most ``most_rows``. Counting reads only the files' footers. A larger
    table is joined by shuffling both sides."""
    return F.broadcast(table) if table.count() <= most_rows else table
