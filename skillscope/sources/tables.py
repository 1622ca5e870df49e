"""Scans.

Every scan uses a declared schema, never inference, so a bad file cannot change
column types and Parquet can push filters and column pruning down to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillscope.schema import POSTINGS_COLUMNS, POSTINGS_SCHEMA, TABLE_SCHEMAS

CORRUPT_COLUMN = "_corrupt_record"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder, with its declared schema when the
    library knows it."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_postings(
    spark: SparkSession,
    source: str,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Scan a postings collection with the declared postings schema. Format and
    options pass through to ``spark.read``, so any connector that yields the
    eight postings fields can be used."""
    df = spark.read.format(format).schema(POSTINGS_SCHEMA).options(**options).load(source)
    return df.select(*POSTINGS_COLUMNS)


def read_postings_json(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a JSON-lines export of the postings collection.

    Values are kept as exported: ``""`` and null stay distinct, array order and
    repeats are kept, fields missing from an object read as null and fields not
    in the schema are ignored. Lines that are not valid JSON do not fail the
    read; they are returned in the second frame (``line``), one row per
    line, so callers can count or quarantine them. Lines are read as text and
    parsed with ``from_json`` against the declared schema, which splits like
    any text file.

    Returns ``(postings, malformed)``.
    """
    schema = T.StructType(list(POSTINGS_SCHEMA.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    lines = spark.read.text(path).where(F.trim("value") != "")
    parsed = lines.select(
        "value",
        F.from_json(
            "value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN}
        ).alias("r"),
    )
    malformed = F.col("r").isNull() | F.col(f"r.{CORRUPT_COLUMN}").isNotNull()
    good = parsed.where(~malformed).select(*[F.col(f"r.{c}").alias(c) for c in POSTINGS_COLUMNS])
    bad = parsed.where(malformed).select(F.col("value").alias("line"))
    return good, bad
