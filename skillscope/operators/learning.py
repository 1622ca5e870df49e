"""Learned views of postings with Spark ML: skill embeddings, job-profile
clusters and skill recommendations for companies.

The models are fitted on distributed DataFrames; what the driver holds is
bounded by a parameter (the skill vocabulary size, the number of clusters or
the factor rank), never by the number of postings or companies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.operators.mentions import listed_skills, skill_mentions, skill_set
from skillscope.operators.ranking import rank_rows_split, top_rows_per_group
from skillscope.sources.versioned import work_dir


def extra_passes(tasks: int, postings: int) -> int:
    """Passes that make up for averaging the models of ``tasks`` tasks. Tasks with
    more than 20,000 postings learn more in each pass and need fewer."""
    return round((tasks**0.5 - 1) * min(1.0, 20_000 * tasks / max(postings, 1)))


def skill_embeddings(
    current: DataFrame,
    dimensions: int = 32,
    window: int = 5,
    iterations: int = 5,
    partitions: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Word2Vec vectors of skills, treating each posting's stack (skills in
    listed order) as a sentence, so skills listed near each other get close
    vectors. Every skill gets one, however rarely it is listed.

    Training runs in ``partitions`` tasks, by default one for every 20,000
    postings and at most 64. Their models are averaged after each pass, which
    takes ``iterations`` passes and some more where a task has few postings, so
    the work grows no faster than the postings. Columns: ``skill, vector``
    (array<double> of ``dimensions``)."""
    work_dir(current.sparkSession)
    sentences = current.select(listed_skills("skill_stacks").alias("skills")).where(F.size("skills") >= 1).checkpoint()
    total = sentences.count()
    tasks = partitions or min(64, max(1, round(total / 20_000)))
    model = Word2Vec(
        vectorSize=dimensions,
        windowSize=window,
        minCount=1,
        numPartitions=tasks,
        maxIter=iterations + extra_passes(tasks, total),
        seed=seed,
        inputCol="skills",
        outputCol="_vec",
    ).fit(sentences)
    return model.getVectors().select(F.col("word").alias("skill"), vector_to_array("vector").alias("vector"))


def posting_clusters(
    current: DataFrame,
    k: int = 8,
    features: int = 4096,
    profile_size: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Cluster postings by their skill sets (skills hashed to ``features``
    numbers, L2-normalised, k-means). Postings without skills have a null
    cluster and profile. Each cluster is described by its
    ``profile``: the skills most often listed by its postings, which name the
    job profile (data, backend, mobile and so on).
    Columns: ``posting_id, cluster, profile``."""
    sets = current.select("posting_id", skill_set("skill_stacks").alias("skills")).where(F.size("skills") > 0)
    bags = HashingTF(inputCol="skills", outputCol="_bag", binary=True, numFeatures=features).transform(sets)
    vectors = Normalizer(inputCol="_bag", outputCol="features", p=2.0).transform(bags)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50).fit(vectors)
    assigned = model.transform(vectors).select("posting_id", "skills", F.col("cluster").cast("int").alias("cluster"))
    per_skill = (
        assigned.select("cluster", F.explode("skills").alias("skill"))
        .groupBy("cluster", "skill")
        .agg(F.count("*").alias("n"))
    )
    top = top_rows_per_group(per_skill, ["cluster"], [F.desc("n"), F.asc("skill")], profile_size)
    profiles = top.groupBy("cluster").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "skill"))), lambda x: x["skill"]).alias("profile")
    )
    described = assigned.join(profiles, "cluster", "left").select("posting_id", "cluster", "profile")
    return current.select("posting_id").join(described, "posting_id", "left")


def _dense_ids(values: DataFrame, column: str, id_column: str) -> DataFrame:
    """0.. integer ids for the distinct values of ``column`` in sorted order.
    They are checkpointed, so every later use sees the same ids."""
    names = values.select(column).distinct().withColumn("_all", F.lit(0))
    ranked = rank_rows_split(names, "_all", [F.asc(column)])
    return ranked.select(column, (F.col("rank") - 1).cast("int").alias(id_column)).checkpoint()


def company_skill_recommendations(
    current: DataFrame,
    k: int = 10,
    rank: int = 16,
    reg: float = 0.05,
    alpha: float = 10.0,
    iterations: int = 10,
    seed: int = 11,
) -> DataFrame:
    """For each company, the ``k`` skills it does not list yet that companies
    with similar demand do: implicit-feedback ALS on company x skill mention
    counts, known skills removed. Columns: ``company_name, rank, skill,
    score``. The counts are checkpointed, so the postings are read and reduced once."""
    work_dir(current.sparkSession)
    demand = (
        skill_mentions(current)
        .where(F.col("company_name").isNotNull())
        .groupBy("company_name", "skill")
        .agg(F.count("*").cast("float").alias("mentions"))
        .checkpoint()
    )
    companies = _dense_ids(demand, "company_name", "company_id")
    skills = _dense_ids(demand, "skill", "skill_id")
    rated = demand.join(companies, "company_name").join(skills, "skill").select(
        "company_id", "skill_id", "skill", "company_name", "mentions"
    )
    als = ALS(
        userCol="company_id",
        itemCol="skill_id",
        ratingCol="mentions",
        implicitPrefs=True,
        rank=rank,
        regParam=reg,
        alpha=alpha,
        maxIter=iterations,
        seed=seed,
        coldStartStrategy="drop",
    ).fit(rated)
    known = rated.select("company_id", "skill_id")
    # Companies are asked for in groups that list up to 1, 2, 4, ... skills, so one that
    # lists nearly all skills does not lengthen the lists of the others.
    sizes = known.groupBy("company_id").count().withColumn("step", F.ceil(F.log2("count")).cast("int")).checkpoint()
    steps = sorted(r["step"] for r in sizes.select("step").distinct().collect())
    parts = [als.recommendForUserSubset(sizes.where(F.col("step") == n).select("company_id"), k + 2**n) for n in steps]
    if not parts:
        return rated.select("company_name", F.lit(0).cast("long").alias("rank"), "skill", F.lit(0.0).alias("score"))
    recs = reduce(DataFrame.unionByName, parts).select("company_id", F.explode("recommendations").alias("r")).select("company_id", F.col("r.skill_id").alias("skill_id"), F.col("r.rating").cast("double").alias("score"))
    unseen = recs.join(known, ["company_id", "skill_id"], "left_anti")
    top = top_rows_per_group(unseen, ["company_id"], [F.desc("score"), F.asc("skill_id")], k)
    return (
        top.join(companies, "company_id")
        .join(skills, "skill_id")
        .select("company_name", "rank", "skill", "score")
    )
