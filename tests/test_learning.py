"""Learned views on made-up postings whose structure is known: three skill
families that never mix."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skillscope.operators import learning
from skillscope.plans import jobs
from tests.fixtures import postings_frame

FAMILIES = {
    "data": ["Python", "SQL", "Spark", "Airflow", "Kafka", "dbt"],
    "web": ["JavaScript", "React", "CSS", "Node", "HTML", "Vue"],
    "mobile": ["Swift", "Kotlin", "Android", "iOS", "Flutter", "Xcode"],
}


def family_rows(seed: int = 1, per_family: int = 120, companies: int = 10):
    rnd = random.Random(seed)
    rows, truth = [], {}
    pid = 0
    for family, skills in FAMILIES.items():
        for i in range(per_family):
            pid += 1
            stack = rnd.sample(skills, rnd.choice([3, 4]))
            company = f"{family}-{i % companies}"
            rows.append((pid, company, "title", stack, "상시"))
            truth[pid] = family
    return rows, truth


@pytest.fixture(scope="module")
def family_postings(spark):
    rows, truth = family_rows()
    return postings_frame(spark, rows).cache(), truth


def test_clusters_recover_families(family_postings):
    df, truth = family_postings
    rows = learning.posting_clusters(df, k=3, profile_size=3).collect()
    by_cluster = defaultdict(Counter)
    for r in rows:
        by_cluster[r.cluster][truth[r.posting_id]] += 1
    purity = sum(c.most_common(1)[0][1] for c in by_cluster.values()) / len(rows)
    assert purity >= 0.95
    for r in rows:
        assert set(r.profile) <= set(FAMILIES[truth[r.posting_id]])


def test_embeddings_place_families_together(family_postings):
    df, _ = family_postings
    emb = learning.skill_embeddings(df, dimensions=16, iterations=10, partitions=4)
    vectors = {r.skill: r.vector for r in emb.collect()}
    family_of = {s: f for f, ss in FAMILIES.items() for s in ss}

    def cos(a, b):
        dot = sum(x * y for x, y in zip(a, b))
        na = sum(x * x for x in a) ** 0.5
        nb = sum(y * y for y in b) ** 0.5
        return dot / (na * nb)

    within, across = [], []
    names = sorted(vectors)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            (within if family_of[a] == family_of[b] else across).append(cos(vectors[a], vectors[b]))
    assert sum(within) / len(within) > sum(across) / len(across) + 0.2


def test_recommendations_stay_in_family_on_held_out_skills(spark):
    rnd = random.Random(4)
    rows, pid = [], 0
    held_out = {}
    for family, skills in FAMILIES.items():
        for c in range(15):
            company = f"{family}-{c}"
            hidden = rnd.choice(skills)
            held_out[company] = (family, hidden)
            for _ in range(6):
                pid += 1
                stack = rnd.sample([s for s in skills if s != hidden], 3)
                rows.append((pid, company, "title", stack, "상시"))
    recs = learning.company_skill_recommendations(postings_frame(spark, rows), k=3).collect()
    # Each company lists every skill of its family but the hidden one, so the
    # hidden skill is the only in-family candidate and should come first.
    first = {r.company_name: r.skill for r in recs if r.rank == 1}
    hits = sum(1 for company, (_, hidden) in held_out.items() if first.get(company) == hidden)
    assert hits / len(held_out) >= 0.8
    listed = {(r[1], s) for r in rows for s in r[3]}
    assert not any((r.company_name, r.skill) in listed for r in recs)


def test_rare_skills_and_empty_stacks_are_kept(family_postings, spark):
    df, _ = family_postings
    extra = postings_frame(spark, [(90001, "solo", "title", ["Rare"], ""), (90002, "none", "title", [], "")])
    both = df.unionByName(extra)
    assert "Rare" in {r.skill for r in learning.skill_embeddings(both, dimensions=8, iterations=1).collect()}
    clusters = {r.posting_id: r.cluster for r in learning.posting_clusters(both, k=4).collect()}
    assert clusters[90001] is not None and clusters[90002] is None
    assert len(clusters) == both.count()


def test_a_company_with_every_skill_does_not_lengthen_the_others(family_postings, spark):
    df, _ = family_postings
    everything = [s for skills in FAMILIES.values() for s in skills]
    both = df.unionByName(postings_frame(spark, [(90003, "all", "title", everything, "")]))
    companies = {}
    for r in learning.company_skill_recommendations(both, k=2).collect():
        companies.setdefault(r.company_name, []).append(r.rank)
    assert "all" not in companies and all(sorted(ranks) == [1, 2] for ranks in companies.values())


def test_company_ids_are_stable(family_postings):
    df, _ = family_postings
    first, second = [
        {tuple(r) for r in learning._dense_ids(df.repartition(n), "company_name", "company_id").collect()} for n in (3, 7)
    ]
    assert first == second and sorted(i for _, i in first) == list(range(len(first)))


def test_passes_over_postings_stay_bounded():
    """A training run over very many postings takes no more passes than asked for."""
    assert learning.extra_passes(13, 260_000) == 3
    assert learning.extra_passes(64, 26_000_000) == 0


def counted(spark, postings):
    """The postings, and a counter of how many of them were read."""
    reads = spark.sparkContext.accumulator(0)

    def read(number):
        reads.add(1)
        return number

    once = F.udf(read, "long").asNondeterministic()
    return postings.withColumn("posting_id", once("posting_id")).where("posting_id >= 0"), reads


def test_recommendations_read_the_postings_once(spark):
    postings, reads = counted(spark, postings_frame(spark, [(i, f"c{i % 4}", None, ["SQL", f"s{i % 4}"], None) for i in range(40)]))
    assert learning.company_skill_recommendations(postings, k=2, rank=2, iterations=1).count() > 0
    assert reads.value == 40


def test_rules_read_the_postings_once(spark, monkeypatch):
    postings, reads = counted(spark, postings_frame(spark, [(i, "a", None, ["SQL", f"s{i % 3}"], None) for i in range(40)]))
    monkeypatch.setattr(jobs, "current", lambda *_: postings)
    assert jobs.skill_association_rules(spark, "").count() == 3
    assert reads.value == 40
