"""The operators applied to a folder of tables, with production parameters.

Every function takes the session and the folder and reads whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillscope.llm import (
    decontamination, near_duplicates, packing, periodic_runs, resharding, secret_scan, source_mixing, spelling_variants, token_counts, toxicity,
    url_filter, vector_search, warc,
)
from skillscope.llm.tables import read_corpus, stored

#: Domain rules for the crawl: (verdict, host and start of the path).
DOMAIN_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
#: Shards that the documents are rewritten into.
SHARDS = 24
#: Bytes that a row takes besides its text.
ROW_BYTES = 8


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector."""
    vectors = read_corpus(spark, tables_dir, "embeddings")
    index = vector_search.build_index(vectors)
    asked = index.where("id % 100 = 0").select("id", "vector", "dim")
    return vector_search.search(index, asked, k=10).withColumnRenamed("id", "vec_id")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. A quarter of the documents, chosen by their
    id, is held out of training for evaluation."""
    docs = read_corpus(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit_classifier(docs, read_corpus(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), F.col("toxic").alias("toxic_for_language")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark."""
    return decontamination.benchmark_passages(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by domain rules and vocabulary."""
    return url_filter.judge_urls(read_corpus(spark, tables_dir, "pages"), DOMAIN_RULES)


def context_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of the corpus for every context limit."""
    return token_counts.context_totals(stored(token_counts.length_histogram(read_corpus(spark, tables_dir, "documents")), "lengths"))


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(read_corpus(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it reads back from normalised web archives."""
    index = warc.archive_pages(read_corpus(spark, tables_dir, "pages"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every possible credential in the documents with the forest's verdict."""
    found = stored(secret_scan.findings(read_corpus(spark, tables_dir, "documents")), "findings")
    return secret_scan.judge_findings(found, secret_scan.fit_forest(secret_scan.label_findings(found)))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum of every
    piece's token ids."""
    pieces = packing.pack_documents(read_corpus(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents rewritten into shards of nearly equal size in bytes."""
    size = f"octet_length(coalesce(text, '')) + {ROW_BYTES}"
    rows = resharding.reshard(read_corpus(spark, tables_dir, "documents"), [1.0] * SHARDS, size)
    return rows.select(
        "doc_id",
        F.expr(size).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def word_forms(docs: DataFrame) -> DataFrame:
    """Spelling variants among the longer words of the documents."""
    return spelling_variants.spelling_groups(stored(spelling_variants.count_words(docs), "words"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Repetitive stretches of every document: their number, the one with the most
    periods, and digests of all of them and of the text without them."""
    found = periodic_runs.periodic_runs(docs)
    more = lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a)
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    lines = F.concat_ws("", F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))))
    return found.withColumn("most", F.aggregate("runs", F.get("runs", F.lit(0)), more)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a training mix repeats each document, so that sources have their
    share of the words."""
    return source_mixing.mix_sources(read_corpus(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
