"""From raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns documents again; the last returns sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.llm import decontamination, near_duplicates, packing, secret_scan, toxicity
from skillscope.llm.tables import read_corpus, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents whose toxicity reaches the threshold of their language.
    Documents with a null id stay."""
    model = toxicity.fit_classifier(docs, read_corpus(spark, tables_dir, "labels"))
    rejected = stored(toxicity.score_documents(docs, model).where("toxic").select("doc_id").distinct(), "toxic")
    return docs.join(rejected, "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate class, the one with the
    smallest id, and one row of every id. Documents with a null id stay."""
    copies = near_duplicates.near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id")
    kept = docs.join(stored(copies, "copies"), "doc_id", "left_anti")
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item. Documents with a null id
    stay."""
    leaks = decontamination.benchmark_passages(docs, read_corpus(spark, tables_dir, "benchmark"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts and bring ``n_chars`` up to date. Every
    document stays."""
    found = stored(secret_scan.findings(docs), "findings")
    judged = secret_scan.judge_findings(found, secret_scan.fit_forest(secret_scan.label_findings(found)))
    secrets = stored(judged.where("secret").groupBy("doc_id").agg(F.collect_set("value").alias("_secrets")), "secrets")
    text = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(secret_scan.masked("text", "_secrets"))
    changed = docs.join(secrets, "doc_id", "left").withColumn("text", text)
    length = F.when(F.col("_secrets").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)
    return changed.withColumn("n_chars", length).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences, with their token ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, storing each result."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
