"""Jobs over a folder of Parquet tables.

Each function takes ``(spark, tables_dir, **parameters)``, reads the tables it
needs with their declared schemas and returns the result as a DataFrame:
lazy for queries, or read back from the table written for jobs whose result
is a stored table.
Parameter defaults are the everyday settings of the site's pages: the
reference time of closing-date charts, the search terms and so on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillscope.operators import accounts as acc
from skillscope.operators import (
    affinity,
    change_points,
    crawl,
    deadlines,
    employers,
    forecast,
    graph,
    leaderboard,
    learning,
    mentions,
    mining,
    rivals,
    search,
    similar_skills,
    similarity,
    sketches,
    spellings,
    survival,
    titles,
    trends,
    visits,
)
from skillscope.operators import current as versions
from skillscope.plans import accounts as account_jobs
from skillscope.plans import postings as posting_jobs
from skillscope.plans import profile
from skillscope.sources.tables import read_table, table_path
from skillscope.sources.versioned import VersionedTable, job_dir, work_dir

AS_OF = "2024-06-15 12:00:00"
AS_OF_DAY = "2024-06-15"
CUT = "2024-07-01 00:00:00"


def publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Commit ``df`` as the first version of a new table for this run under
    the session's work folder and return the stored table."""
    table = VersionedTable(spark, job_dir(spark, name))
    table.commit(df, 1)
    return table.read()


def postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All crawl records."""
    return read_table(spark, tables_dir, "postings")


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current postings: the newest record per posting id."""
    return versions.current_postings(versions.dealt_by_posting(postings(spark, tables_dir), small=False))


def current_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current-postings table and return it as stored."""
    return publish(spark, "current_postings", current(spark, tables_dir))


def parse_deadlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deadlines.parse_deadlines(current(spark, tables_dir))


def deadline_kind_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deadlines.deadline_kind_counts(current(spark, tables_dir))


def deadline_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deadlines.deadline_counts(current(spark, tables_dir))


def deadline_histogram(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, skills=None) -> DataFrame:
    return deadlines.deadline_histogram(current(spark, tables_dir), as_of, skills)


def always_open_counts(spark: SparkSession, tables_dir: str, skills=None) -> DataFrame:
    return deadlines.always_open_counts(current(spark, tables_dir), skills)


def recently_closed(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    return deadlines.recently_closed(current(spark, tables_dir), as_of, days)


def skill_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the leaderboard table and return it as stored."""
    return publish(spark, "skill_leaderboard", leaderboard.skill_leaderboard(current(spark, tables_dir)))


def top_skills(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return leaderboard.top_skills(current(spark, tables_dir), n)


def search_skills(spark: SparkSession, tables_dir: str, term: str = "sql") -> DataFrame:
    return leaderboard.search_skills(current(spark, tables_dir), term)


def skill_summary(spark: SparkSession, tables_dir: str, skills=("SQL", "Python", "NoSuchSkill")) -> DataFrame:
    return leaderboard.skill_summary(current(spark, tables_dir), skills)


def skill_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mentions.skill_mentions(current(spark, tables_dir))


def cohort_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mentions.cohort_sizes(current(spark, tables_dir))


def skill_cohorts(spark: SparkSession, tables_dir: str, skills=None) -> DataFrame:
    return mentions.skill_memberships(current(spark, tables_dir), skills)


def skill_location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.skill_location_counts(current(spark, tables_dir))


def categorized_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.categorized_leaderboard(current(spark, tables_dir), read_table(spark, tables_dir, "skill_categories"))


def category_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.category_demand(current(spark, tables_dir), read_table(spark, tables_dir, "skill_categories"))


def company_skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.company_skill_demand(current(spark, tables_dir))


def approx_company_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.approx_company_counts(current(spark, tables_dir))


def related_skills(spark: SparkSession, tables_dir: str, skills=None, k: int = 5) -> DataFrame:
    return affinity.related_skills(current(spark, tables_dir), skills, k)


def skill_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affinity.skill_pair_counts(current(spark, tables_dir))


def popular_stacks(spark: SparkSession, tables_dir: str, skills=None, k=None) -> DataFrame:
    return affinity.popular_stacks(current(spark, tables_dir), skills, k)


def companion_skills(spark: SparkSession, tables_dir: str, skills=None, n: int = 12) -> DataFrame:
    return affinity.companion_skills(current(spark, tables_dir), skills, n)


def suggested_skillsets(spark: SparkSession, tables_dir: str, skills=None) -> DataFrame:
    return affinity.suggested_skillsets(current(spark, tables_dir), skills)


def demand_change(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_DAY, days: int = 60) -> DataFrame:
    return trends.demand_change(current(spark, tables_dir), as_of, days)


def leaderboard_change(spark: SparkSession, tables_dir: str, cut: str = CUT) -> DataFrame:
    return trends.leaderboard_change(postings(spark, tables_dir), cut)


def skill_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.skill_monthly_trend(current(spark, tables_dir))


def open_postings_daily(spark: SparkSession, tables_dir: str, start: str = "2023-01-01", end: str = "2024-12-31") -> DataFrame:
    return trends.open_postings_daily(current(spark, tables_dir), start, end)


def stack_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.stack_length_quantiles(current(spark, tables_dir))


def search_titles(spark: SparkSession, tables_dir: str, term: str = "java") -> DataFrame:
    return search.search_titles(current(spark, tables_dir), term)


def count_titles(spark: SparkSession, tables_dir: str, term: str = "java") -> DataFrame:
    return search.count_titles(current(spark, tables_dir), term)


def like_titles(spark: SparkSession, tables_dir: str, pattern: str = "%java%dev%") -> DataFrame:
    return search.like_titles(current(spark, tables_dir), pattern)


def search_postings(spark: SparkSession, tables_dir: str, term: str = "sql") -> DataFrame:
    return search.search_postings(current(spark, tables_dir), term)


def posting_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.posting_history(postings(spark, tables_dir))


def normalize_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.normalize_registrations(read_table(spark, tables_dir, "registrations"))


def screen_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the screening report of the folder's sign-up batch and return
    it as stored."""
    report = acc.screen_registrations(
        read_table(spark, tables_dir, "registrations"), read_table(spark, tables_dir, "accounts")
    ).select("request_id", "email", "username", "accepted", "reasons")
    return publish(spark, "registration_report", report)


def register_accounts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return acc.register_accounts(
        read_table(spark, tables_dir, "registrations"), read_table(spark, tables_dir, "accounts"), as_of
    )


def screen_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.screen_updates(read_table(spark, tables_dir, "account_updates"), read_table(spark, tables_dir, "accounts"))


def match_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.match_accounts(read_table(spark, tables_dir, "login_probes"), read_table(spark, tables_dir, "accounts"))


def visible_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.visible_profiles(read_table(spark, tables_dir, "profile_views"), read_table(spark, tables_dir, "accounts"))


def search_accounts(spark: SparkSession, tables_dir: str, term: str = "OTTER") -> DataFrame:
    return acc.search_accounts(read_table(spark, tables_dir, "accounts"), term)


def duplicate_email_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.duplicate_email_accounts(read_table(spark, tables_dir, "accounts"))


def min_postings_for(current_df: DataFrame, per_hundred: int = 1, floor: int = 2) -> int:
    """Support threshold: ``per_hundred`` percent of current postings, rounded
    up, at least ``floor`` (one count action)."""
    return max(floor, -(-current_df.count() * per_hundred // 100))


def load_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conform the postings files of the folder into a new table (with a
    quarantine table beside it) under the session's work folder."""
    out = job_dir(spark, "load_postings")
    return posting_jobs.load_postings(
        spark, table_path(tables_dir, "postings"), f"{out}/postings", f"{out}/quarantine"
    )


def update_accounts(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Accounts after applying the folder's profile requests."""
    result, _ = account_jobs.updated_accounts(
        read_table(spark, tables_dir, "account_updates"), read_table(spark, tables_dir, "accounts"), as_of
    )
    return result


def skill_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return leaderboard.skill_name_variants(current(spark, tables_dir))


def current_stacks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The skill lists of current postings, checkpointed for jobs that read them
    several times."""
    work_dir(spark)
    return current(spark, tables_dir).select("skill_stacks").checkpoint()


def frequent_skillsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_stacks(spark, tables_dir)
    return mining.frequent_skillsets(cur, min_postings_for(cur))


def skill_association_rules(spark: SparkSession, tables_dir: str, min_confidence: float = 0.5) -> DataFrame:
    cur = current_stacks(spark, tables_dir)
    return mining.skill_association_rules(cur, min_postings_for(cur), min_confidence)


def skill_communities(spark: SparkSession, tables_dir: str, min_postings: int = 20) -> DataFrame:
    return graph.skill_communities(current(spark, tables_dir), min_postings)


def skill_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.skill_pagerank(current(spark, tables_dir))


def near_duplicate_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similarity.near_duplicate_postings(current(spark, tables_dir))


def approx_top_skills(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return sketches.approx_top_skills(current(spark, tables_dir), k)


def skill_profile(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return publish(spark, "skill_profile", profile.skill_profile(profile.detail_input(current(spark, tables_dir)), as_of))


def skill_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.skill_embeddings(current(spark, tables_dir))


def posting_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.posting_clusters(current(spark, tables_dir))


def company_skill_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return learning.company_skill_recommendations(current(spark, tables_dir))


def crawl_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily health report on the crawl feed and return it."""
    return publish(spark, "crawl_quality", crawl.crawl_quality(postings(spark, tables_dir)))


def hard_to_fill_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per skill, how often and by how long employers prolong its postings."""
    return crawl.hard_to_fill_skills(postings(spark, tables_dir))


def company_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill mix and closing-date habits of every company."""
    return employers.company_profiles(current(spark, tables_dir))


def missing_title_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills that titles name but skill lists lack."""
    work_dir(spark)
    return titles.missing_title_skills(current(spark, tables_dir).select("posting_id", "job_title", "skill_stacks").checkpoint())


def similar_companies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every company, those that ask for the most similar skills."""
    work_dir(spark)
    return rivals.similar_companies(current(spark, tables_dir), k)


def skill_demand_forecast(spark: SparkSession, tables_dir: str, as_of: str = "2024-10-01", months: int = 3) -> DataFrame:
    """Write the forecast of every skill's demand, and the errors that its methods
    made on the months before, and return the forecast."""
    records = postings(spark, tables_dir)
    errors = publish(spark, "skill_demand_forecast_errors", forecast.held_out_errors(records, as_of, months))
    return publish(spark, "skill_demand_forecast", forecast.skill_demand_forecast(records, errors, as_of, months))


def skill_similarity_search(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Write skill vectors with their nearest neighbours, and a check of the vectors
    on held-out postings, and return the neighbours."""
    work_dir(spark)
    stacks = current(spark, tables_dir).select("posting_id", "skill_stacks").checkpoint()
    publish(spark, "skill_vector_check", similar_skills.held_out_cosines(stacks))
    vectors = publish(spark, "skill_vectors", similar_skills.skill_vectors(stacks))
    return publish(spark, "skill_neighbours", similar_skills.similar_skills(vectors, k))


def posting_survival(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_DAY) -> DataFrame:
    """Per skill, the share of postings still open after each number of days."""
    return survival.posting_survival(current(spark, tables_dir), as_of)


def demand_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which the demand for a skill moved to a lasting new level."""
    work_dir(spark)
    return change_points.demand_change_points(current(spark, tables_dir))


def profile_view_sessions(spark: SparkSession, tables_dir: str, pause: str = "30 minutes") -> DataFrame:
    """Visits of people who browse profiles, split at longer pauses."""
    return visits.profile_view_sessions(read_table(spark, tables_dir, "profile_views"), pause)


def profiles_as_viewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Username and email of a profile at the moment of each view."""
    accounts = read_table(spark, tables_dir, "accounts")
    edits = read_table(spark, tables_dir, "account_updates").where("action = 'edit'")
    valid, _ = account_jobs.valid_updates(edits, accounts)
    return visits.profiles_as_viewed(read_table(spark, tables_dir, "profile_views"), accounts, valid)


def closing_date_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per closing date in reading order: always open, then newest first."""
    return deadlines.closing_date_report(current(spark, tables_dir))


def standardize_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current postings with one spelling for every company and skill,
    and the mapping from stored to standard spellings, and return the postings."""
    work_dir(spark)
    cur = current(spark, tables_dir).checkpoint()
    mapping = publish(spark, "standard_spellings", spellings.standard_spellings(spellings.posting_names(cur)))
    return publish(spark, "standardized_postings", spellings.with_standard_names(cur, mapping))
