"""DuckDB SQL that states, independently of Spark, what each job in
:mod:`skillscope.plans.jobs` returns. Tests run these over the same Parquet
tables (registered as views under their table names) and compare.

The shared pieces are the current-postings reduction, the closing-date parser
and the unnesting of stacks into mentions.
"""

from __future__ import annotations

CURRENT_POSTINGS_CTE = """cur AS (
  SELECT * FROM postings WHERE posting_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY crawled_at DESC NULLS LAST) = 1
)"""


def _part(text: str, i: int) -> str:
    p = f"trim(string_split({text}, '.')[{i}])"
    return f"CASE WHEN regexp_full_match({p}, '[0-9]+') THEN try_cast({p} AS INTEGER) END"


def deadline_sql(text: str = "job_posting_date") -> str:
    """Closing date parsed from the text (null unless it is a valid date)."""
    y, m, d = (_part(text, i) for i in (1, 2, 3))
    return f"CASE WHEN ({y}) >= 1 THEN try(make_date({y}, {m}, {d})) END"


def kind_sql(text: str = "job_posting_date") -> str:
    return (
        f"CASE WHEN {text} = '상시' THEN 'always_open' "
        f"WHEN {text} IS NULL OR {text} = '' THEN 'missing' "
        f"WHEN ({deadline_sql(text)}) IS NOT NULL THEN 'dated' ELSE 'invalid' END"
    )


DATED_CTE = f"""dl AS (
  SELECT *, {deadline_sql()} AS deadline, {kind_sql()} AS deadline_kind FROM cur
)"""

MENTIONS_CTE = """m AS (
  SELECT * FROM (
    SELECT posting_id, company_name, location,
           unnest(skill_stacks) AS skill,
           unnest(generate_series(1, len(skill_stacks))) AS position
    FROM cur
  ) WHERE skill IS NOT NULL AND skill <> ''
)"""

SETS_CTE = """ps AS (
  SELECT DISTINCT posting_id, skill FROM m
)"""

STATS_CTE = """st AS (
  SELECT skill, count(*) AS skill_count, count(DISTINCT company_name) AS company_count
  FROM m GROUP BY skill
),
lb AS (
  SELECT row_number() OVER (ORDER BY skill_count DESC, skill) AS rank, * FROM st
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


CURRENT_POSTINGS_SQL = _with(CURRENT_POSTINGS_CTE) + "SELECT * FROM cur"

PARSE_DEADLINES_SQL = _with(CURRENT_POSTINGS_CTE, DATED_CTE) + (
    "SELECT posting_id, job_posting_date, deadline, deadline_kind FROM dl"
)

DEADLINE_KIND_COUNTS_SQL = _with(CURRENT_POSTINGS_CTE, DATED_CTE) + """
SELECT k.deadline_kind, count(dl.posting_id) AS posting_count
FROM (VALUES ('dated'), ('always_open'), ('missing'), ('invalid')) k(deadline_kind)
LEFT JOIN dl USING (deadline_kind)
GROUP BY k.deadline_kind"""

DEADLINE_COUNTS_SQL = _with(CURRENT_POSTINGS_CTE, DATED_CTE) + """
SELECT deadline_kind, deadline, count(*) AS posting_count FROM dl GROUP BY ALL"""

DEADLINE_HISTOGRAM_SQL = _with(CURRENT_POSTINGS_CTE, DATED_CTE, MENTIONS_CTE, SETS_CTE) + """
SELECT ps.skill, dl.deadline, count(*) AS posting_count
FROM ps JOIN dl USING (posting_id)
WHERE CAST(dl.deadline AS TIMESTAMP) BETWEEN TIMESTAMP '2024-06-15 12:00:00' - INTERVAL 60 DAY
                                     AND TIMESTAMP '2024-06-15 12:00:00' + INTERVAL 30 DAY
GROUP BY ALL"""

ALWAYS_OPEN_COUNTS_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE, SETS_CTE) + """
SELECT ps.skill, count(*) FILTER (WHERE cur.job_posting_date = '상시') AS always_open_count
FROM ps JOIN cur USING (posting_id) GROUP BY ps.skill"""

RECENTLY_CLOSED_SQL = _with(CURRENT_POSTINGS_CTE, DATED_CTE) + """
SELECT 'dated' AS deadline_kind, deadline, count(*) AS posting_count FROM dl
WHERE CAST(deadline AS TIMESTAMP) BETWEEN TIMESTAMP '2024-06-15 12:00:00' - INTERVAL 90 DAY
                                  AND TIMESTAMP '2024-06-15 12:00:00'
GROUP BY deadline
UNION ALL
SELECT 'always_open', NULL::DATE, count(*) FILTER (WHERE job_posting_date = '상시') FROM cur"""

SKILL_LEADERBOARD_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE, STATS_CTE) + (
    "SELECT rank, skill, skill_count, company_count FROM lb"
)


def _display(c: str) -> str:
    return f"CASE WHEN starts_with({c}, '/') THEN {c} ELSE replace({c}, '/', 'and') END"


def _medal(c: str) -> str:
    return f"CASE {c} WHEN 1 THEN 'gold' WHEN 2 THEN 'silver' WHEN 3 THEN 'bronze' END"


TOP_SKILLS_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE, STATS_CTE) + f"""
SELECT rank, skill, {_display('skill')} AS display_name, skill_count, company_count, {_medal('rank')} AS medal
FROM lb WHERE rank <= 100"""

SEARCH_SKILLS_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE) + f"""
SELECT row_number() OVER (ORDER BY skill_count DESC, skill) AS rank, skill,
       {_display('skill')} AS display_name, skill_count, company_count
FROM (
  SELECT skill, count(*) AS skill_count, count(DISTINCT company_name) AS company_count
  FROM m WHERE contains(lower(skill), lower('sql')) GROUP BY skill
)"""

SKILL_SUMMARY_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE, STATS_CTE) + f"""
SELECT skill, rank, skill_count, company_count, {_medal('rank')} AS medal
FROM lb WHERE skill IN ('SQL', 'Python', 'NoSuchSkill')"""

SKILL_MENTIONS_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE) + (
    "SELECT posting_id, CAST(position AS INTEGER) AS position, skill, company_name FROM m"
)

COHORT_SIZES_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE) + (
    "SELECT skill, count(DISTINCT posting_id) AS posting_count FROM m GROUP BY skill"
)

SKILL_COHORTS_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE) + (
    "SELECT skill, posting_id, CAST(count(*) AS INTEGER) AS mentions FROM m GROUP BY skill, posting_id"
)

SKILL_LOCATION_COUNTS_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE) + (
    "SELECT skill, count(DISTINCT location) AS location_count FROM m GROUP BY skill"
)

CATEGORIZED_LEADERBOARD_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE, STATS_CTE) + """
SELECT lb.rank, lb.skill, lb.skill_count, lb.company_count, c.category
FROM lb LEFT JOIN skill_categories c ON c.skill = lb.skill"""

CATEGORY_DEMAND_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE) + """
SELECT c.category, count(DISTINCT m.skill) AS skill_count, count(*) AS mention_count,
       count(DISTINCT m.posting_id) AS posting_count
FROM m LEFT JOIN skill_categories c ON c.skill = m.skill
GROUP BY c.category"""

COMPANY_SKILL_DEMAND_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE) + """
SELECT company_name, skill, mention_count, posting_count,
       row_number() OVER (PARTITION BY company_name ORDER BY mention_count DESC, skill) AS rank
FROM (
  SELECT company_name, skill, count(*) AS mention_count, count(DISTINCT posting_id) AS posting_count
  FROM m WHERE company_name IS NOT NULL GROUP BY ALL
)"""

RELATED_SKILLS_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE, SETS_CTE) + """,
co AS (SELECT skill, count(*) AS n FROM ps GROUP BY skill),
pairs AS (
  SELECT ps.skill, m.skill AS related_skill, count(*) AS mention_count
  FROM ps JOIN m ON m.posting_id = ps.posting_id AND m.skill <> ps.skill
  GROUP BY ALL
)
SELECT * FROM (
  SELECT pairs.skill,
         row_number() OVER (PARTITION BY pairs.skill ORDER BY mention_count DESC, related_skill) AS rank,
         related_skill, mention_count,
         round(CAST(mention_count AS DOUBLE) / CAST(co.n AS DOUBLE) * 100.0, 2) AS pct
  FROM pairs JOIN co USING (skill)
) WHERE rank <= 5"""

SKILL_PAIR_COUNTS_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE, SETS_CTE) + """
SELECT a.skill, b.skill AS related_skill, count(*) AS posting_count
FROM ps a JOIN ps b ON a.posting_id = b.posting_id AND a.skill <> b.skill
GROUP BY ALL"""

# Lists sort with null elements first: each element is mapped to a text that
# keeps the order of non-null values and puts null below all of them.
_STACK_KEY = "list_transform(skill_stacks, lambda x: coalesce('1' || x, '0'))"

POPULAR_STACKS_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE, SETS_CTE) + f""",
sc AS (
  SELECT skill_stacks, count(*) AS posting_count FROM cur
  WHERE len(list_filter(skill_stacks, lambda x: x IS NOT NULL AND x <> '')) > 0
  GROUP BY skill_stacks
),
sk AS (
  SELECT DISTINCT unnest(list_filter(skill_stacks, lambda x: x IS NOT NULL AND x <> '')) AS skill, skill_stacks, posting_count
  FROM sc
)
SELECT skill, row_number() OVER (PARTITION BY skill ORDER BY posting_count DESC, {_STACK_KEY}) AS rank,
       skill_stacks, posting_count
FROM sk"""

COMPANION_SKILLS_SQL = _with(CURRENT_POSTINGS_CTE) + f""",
sc AS (
  SELECT skill_stacks, count(*) AS posting_count FROM cur
  WHERE len(list_filter(skill_stacks, lambda x: x IS NOT NULL AND x <> '')) > 0
  GROUP BY skill_stacks
),
so AS (
  SELECT row_number() OVER (ORDER BY posting_count DESC, {_STACK_KEY}) AS stack_rank, skill_stacks FROM sc
),
el AS (
  SELECT stack_rank, unnest(skill_stacks) AS e, unnest(generate_series(1, len(skill_stacks))) AS pos FROM so
),
el2 AS (SELECT * FROM el WHERE e IS NOT NULL AND e <> ''),
anchors AS (SELECT DISTINCT stack_rank, e AS skill FROM el2),
firsts AS (
  SELECT a.skill, el2.e AS companion, min(struct_pack(r := el2.stack_rank, p := el2.pos)) AS k
  FROM anchors a JOIN el2 ON el2.stack_rank = a.stack_rank AND el2.e <> a.skill
  GROUP BY ALL
)
SELECT * FROM (
  SELECT skill, row_number() OVER (PARTITION BY skill ORDER BY k.r, k.p) AS position, companion,
         {_display('companion')} AS display_name
  FROM firsts
) WHERE position <= 12"""

SUGGESTED_SKILLSETS_SQL = (
    "WITH comp AS (" + COMPANION_SKILLS_SQL + ")\n"
    + """SELECT skill, CAST(ceil(position / 3.0) AS BIGINT) AS set_no,
       list_prepend(skill, list(companion ORDER BY position)) AS members
FROM comp GROUP BY skill, set_no"""
)


def _open_on(day: str) -> str:
    return (
        f"(posted_on IS NOT NULL AND posted_on <= {day} AND "
        f"(job_posting_date = '상시' OR ({deadline_sql()}) >= {day}))"
    )


DEMAND_CHANGE_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE, SETS_CTE) + f""",
f AS (
  SELECT ps.skill,
         coalesce({_open_on("DATE '2024-06-15'")}, false) AS o_now,
         coalesce({_open_on("DATE '2024-06-15' - INTERVAL 60 DAY")}, false) AS o_before
  FROM ps JOIN cur USING (posting_id)
)
SELECT skill, count(*) FILTER (WHERE o_now) AS open_now, count(*) FILTER (WHERE o_before) AS open_before,
       count(*) FILTER (WHERE o_now) - count(*) FILTER (WHERE o_before) AS change,
       CASE WHEN count(*) FILTER (WHERE o_before) <> 0 THEN
         round(CAST(count(*) FILTER (WHERE o_now) - count(*) FILTER (WHERE o_before) AS DOUBLE)
               / CAST(count(*) FILTER (WHERE o_before) AS DOUBLE) * 100.0, 1) END AS pct_change
FROM f GROUP BY skill"""


def _snapshot(where: str) -> str:
    return f"""(
  WITH c AS (
    SELECT * FROM postings WHERE posting_id IS NOT NULL {where}
    QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY crawled_at DESC NULLS LAST) = 1
  ),
  mm AS (
    SELECT * FROM (SELECT company_name, location, unnest(skill_stacks) AS skill FROM c)
    WHERE skill IS NOT NULL AND skill <> ''
  ),
  s AS (
    SELECT skill, count(*) AS skill_count, count(DISTINCT company_name) AS company_count,
           count(DISTINCT location) AS location_count FROM mm GROUP BY skill
  )
  SELECT row_number() OVER (ORDER BY skill_count DESC, skill) AS rank, * FROM s
)"""


LEADERBOARD_CHANGE_SQL = f"""
SELECT coalesce(n.skill, p.skill) AS skill, n.rank, p.rank AS previous_rank,
       coalesce(n.skill_count, 0) AS skill_count,
       coalesce(n.skill_count, 0) - coalesce(p.skill_count, 0) AS skill_count_change,
       coalesce(n.company_count, 0) AS company_count,
       coalesce(n.company_count, 0) - coalesce(p.company_count, 0) AS company_count_change,
       coalesce(n.location_count, 0) AS location_count,
       coalesce(n.location_count, 0) - coalesce(p.location_count, 0) AS location_count_change
FROM {_snapshot("")} n
FULL OUTER JOIN {_snapshot("AND crawled_at < TIMESTAMP '2024-07-01 00:00:00'")} p ON n.skill = p.skill"""

SKILL_MONTHLY_TREND_SQL = _with(CURRENT_POSTINGS_CTE) + """,
d AS (SELECT posting_id, date_trunc('month', posted_on)::DATE AS month, skill_stacks FROM cur WHERE posted_on IS NOT NULL),
tot AS (SELECT month, count(*) AS month_postings FROM d GROUP BY month),
sk AS (
  SELECT DISTINCT posting_id, month, skill FROM (SELECT posting_id, month, unnest(skill_stacks) AS skill FROM d)
  WHERE skill IS NOT NULL AND skill <> ''
)
SELECT skill, month, count(*) AS posting_count, tot.month_postings,
       round(CAST(count(*) AS DOUBLE) / CAST(tot.month_postings AS DOUBLE) * 100.0, 2) AS pct
FROM sk JOIN tot USING (month) GROUP BY skill, month, tot.month_postings"""

OPEN_POSTINGS_DAILY_SQL = _with(CURRENT_POSTINGS_CTE) + f""",
days AS (SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT days.day, count(cur.posting_id) AS open_count
FROM days LEFT JOIN cur ON cur.posted_on IS NOT NULL AND cur.posted_on <= days.day
  AND (cur.job_posting_date = '상시' OR ({deadline_sql('cur.job_posting_date')}) >= days.day)
GROUP BY days.day"""

SEARCH_TITLES_SQL = _with(CURRENT_POSTINGS_CTE) + (
    "SELECT posting_id, company_name, job_title FROM cur WHERE contains(lower(job_title), lower('java'))"
)

COUNT_TITLES_SQL = _with(CURRENT_POSTINGS_CTE) + (
    "SELECT count(*) FILTER (WHERE contains(lower(job_title), lower('java'))) AS posting_count FROM cur"
)

LIKE_TITLES_SQL = _with(CURRENT_POSTINGS_CTE) + (
    "SELECT posting_id, job_title FROM cur WHERE upper(job_title) LIKE upper('%java%dev%') ESCAPE '\\'"
)

SEARCH_POSTINGS_SQL = _with(CURRENT_POSTINGS_CTE) + """
SELECT * FROM (
  SELECT posting_id,
         coalesce(contains(lower(company_name), 'sql'), false) AS by_company,
         coalesce(contains(lower(job_title), 'sql'), false) AS by_title,
         coalesce(len(list_filter(skill_stacks, lambda x: x IS NOT NULL AND x <> '' AND contains(lower(x), 'sql'))) > 0, false) AS by_skill
  FROM cur
) WHERE by_company OR by_title OR by_skill"""

POSTING_HISTORY_SQL = """
WITH d AS (
  SELECT DISTINCT ON (posting_id, crawled_at) posting_id, crawled_at, job_posting_date, skill_stacks
  FROM postings WHERE posting_id IS NOT NULL AND crawled_at IS NOT NULL
)
SELECT posting_id, row_number() OVER w AS version, job_posting_date, skill_stacks,
       crawled_at AS valid_from, lead(crawled_at) OVER w AS valid_to,
       lead(crawled_at) OVER w IS NULL AS is_current
FROM d WINDOW w AS (PARTITION BY posting_id ORDER BY crawled_at)"""

_REG_CTE = """r AS (
  SELECT DISTINCT ON (request_id) request_id, lower(trim(email)) AS email, trim(username) AS username,
         is_superuser, requested_at
  FROM registrations
)"""

NORMALIZE_REGISTRATIONS_SQL = _with(_REG_CTE) + """
SELECT request_id, email, username, is_superuser, is_superuser AS is_admin, is_superuser AS is_staff,
       true AS is_active, true AS hide_email,
       list_sort(list_filter([
         CASE WHEN email IS NULL OR email = '' THEN 'email_blank' END,
         CASE WHEN length(email) > 60 THEN 'email_too_long' END,
         CASE WHEN username IS NULL OR username = '' THEN 'username_blank' END,
         CASE WHEN length(username) > 30 THEN 'username_too_long' END], lambda x: x IS NOT NULL)) AS errors
FROM r"""

_SCREEN_CTE = _REG_CTE + """,
c AS (
  SELECT r.*,
    (email IS NULL OR email = '' OR length(email) > 60) AS email_invalid,
    (username IS NULL OR username = '' OR length(username) > 30) AS username_invalid,
    EXISTS (SELECT 1 FROM accounts a WHERE lower(a.email) = r.email) AS email_taken,
    EXISTS (SELECT 1 FROM accounts a WHERE a.username = r.username) AS username_taken
  FROM r
),
v AS (SELECT * FROM c WHERE NOT (email_invalid OR username_invalid OR email_taken OR username_taken)),
s AS (
  SELECT c.*,
    EXISTS (SELECT 1 FROM v WHERE v.email = c.email AND v.request_id < c.request_id) AS email_clash,
    EXISTS (SELECT 1 FROM v WHERE v.username = c.username AND v.request_id < c.request_id) AS username_clash
  FROM c
),
sr AS (
  SELECT s.*, list_sort(list_filter([
      CASE WHEN email_invalid THEN 'email_invalid' END,
      CASE WHEN username_invalid THEN 'username_invalid' END,
      CASE WHEN email_taken THEN 'email_taken' END,
      CASE WHEN username_taken THEN 'username_taken' END,
      CASE WHEN email_clash THEN 'email_clash' END,
      CASE WHEN username_clash THEN 'username_clash' END], lambda x: x IS NOT NULL)) AS reasons
  FROM s
)"""

SCREEN_REGISTRATIONS_SQL = _with(_SCREEN_CTE) + (
    "SELECT request_id, email, username, len(reasons) = 0 AS accepted, reasons FROM sr"
)

REGISTER_ACCOUNTS_SQL = _with(_SCREEN_CTE) + """
SELECT request_id,
       (SELECT coalesce(max(id), 0) FROM accounts) - least((SELECT min(request_id) FROM registrations), 1) + 1 + request_id AS id,
       email, username,
       TIMESTAMP '2024-06-15 12:00:00' AS date_joined, TIMESTAMP '2024-06-15 12:00:00' AS last_login,
       is_superuser AS is_admin, true AS is_active, is_superuser AS is_staff, is_superuser,
       '../static/bootstrap/default_profile.png' AS profile_image, true AS hide_email
FROM sr WHERE len(reasons) = 0"""

SCREEN_UPDATES_SQL = """
WITH u AS (
  SELECT request_id, actor_id, id, action, lower(trim(email)) AS email, trim(username) AS username FROM account_updates
),
c AS (
  SELECT u.*, list_sort(list_filter([
    CASE WHEN action IS NULL OR action NOT IN ('edit', 'activate') THEN 'bad_action' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.id = u.id) THEN 'unknown_account' END,
    CASE WHEN actor_id IS NULL OR actor_id <> id THEN 'not_owner' END,
    CASE WHEN action = 'edit' AND email IS NOT NULL AND (email = '' OR length(email) > 60) THEN 'email_invalid' END,
    CASE WHEN action = 'edit' AND username IS NOT NULL AND (username = '' OR length(username) > 30) THEN 'username_invalid' END,
    CASE WHEN action = 'edit' AND EXISTS (SELECT 1 FROM accounts a WHERE lower(a.email) = u.email AND a.id <> u.id) THEN 'email_taken' END,
    CASE WHEN action = 'edit' AND EXISTS (SELECT 1 FROM accounts a WHERE a.username = u.username AND a.id <> u.id) THEN 'username_taken' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM u
)
SELECT request_id, id, len(reasons) = 0 AS accepted, reasons FROM c"""

MATCH_ACCOUNTS_SQL = """
SELECT p.probe_id, min(a.id) AS account_id, count(a.id) AS match_count
FROM login_probes p
LEFT JOIN accounts a ON lower(a.email) = lower(trim(p.email)) AND trim(p.email) <> ''
GROUP BY p.probe_id"""

VISIBLE_PROFILES_SQL = """
SELECT v.view_id, v.account_id, coalesce(v.viewer_id = v.account_id, false) AS is_self, a.username,
       CASE WHEN coalesce(v.viewer_id = v.account_id, false) OR NOT a.hide_email THEN a.email
            ELSE '**********' END AS shown_email
FROM profile_views v JOIN accounts a ON a.id = v.account_id"""

SEARCH_ACCOUNTS_SQL = """
SELECT id, email, username, profile_image, date_joined, last_login, is_admin, is_staff, is_active
FROM accounts
WHERE coalesce(contains(lower(email), lower('OTTER')), false) OR coalesce(contains(lower(username), lower('OTTER')), false)"""

DUPLICATE_EMAIL_ACCOUNTS_SQL = """
SELECT lower(email) AS email_folded, list_sort(list(id)) AS account_ids, count(*) AS account_count
FROM accounts GROUP BY lower(email) HAVING count(*) >= 2"""


LOAD_POSTINGS_SQL = f"""
WITH d AS (
  SELECT DISTINCT ON (posting_id, crawled_at) * FROM postings
  WHERE posting_id IS NOT NULL AND crawled_at IS NOT NULL
)
SELECT *, {deadline_sql()} AS deadline, {kind_sql()} AS deadline_kind FROM d"""



NEAR_DUPLICATE_POSTINGS_SQL = _with(CURRENT_POSTINGS_CTE) + """,
s AS (
  SELECT posting_id, company_name,
         list_distinct(list_filter(skill_stacks, lambda x: x IS NOT NULL AND x <> '')) AS items
  FROM cur WHERE company_name IS NOT NULL
),
s2 AS (SELECT * FROM s WHERE len(items) >= 2),
p AS (
  SELECT a.posting_id AS posting_id_a, b.posting_id AS posting_id_b, a.company_name,
         len(list_intersect(a.items, b.items)) AS shared, len(a.items) + len(b.items) AS total
  FROM s2 a JOIN s2 b ON a.company_name = b.company_name AND a.posting_id < b.posting_id
)
SELECT posting_id_a, posting_id_b, company_name,
       CAST(shared AS DOUBLE) / CAST(total - shared AS DOUBLE) AS similarity
FROM p WHERE CAST(shared AS DOUBLE) / CAST(total - shared AS DOUBLE) >= 0.8"""


SKILL_PROFILE_SQL = _with(CURRENT_POSTINGS_CTE, MENTIONS_CTE, STATS_CTE) + f""",
ao AS ({ALWAYS_OPEN_COUNTS_SQL}),
rel AS (
  SELECT skill, list(struct_pack(rank := rank, related_skill := related_skill,
                                 mention_count := mention_count, pct := pct) ORDER BY rank) AS related
  FROM ({RELATED_SKILLS_SQL}) GROUP BY skill
),
dh AS (
  SELECT skill, list(struct_pack(deadline := deadline, posting_count := posting_count) ORDER BY deadline) AS deadlines
  FROM ({DEADLINE_HISTOGRAM_SQL}) GROUP BY skill
),
cs AS (
  SELECT skill, list(struct_pack(position := position, companion := companion,
                                 display_name := display_name) ORDER BY position) AS companions
  FROM ({COMPANION_SKILLS_SQL}) GROUP BY skill
)
SELECT lb.rank, lb.skill, lb.skill_count, lb.company_count, {_medal('lb.rank')} AS medal,
       coalesce(ao.always_open_count, 0) AS always_open_count,
       coalesce(rel.related, []) AS related, coalesce(dh.deadlines, []) AS deadlines,
       coalesce(cs.companions, []) AS companions
FROM lb LEFT JOIN ao USING (skill) LEFT JOIN rel USING (skill) LEFT JOIN dh USING (skill) LEFT JOIN cs USING (skill)"""


CRAWL_QUALITY_SQL = f"""
WITH d AS (
  SELECT posting_id, crawled_at, count(*) AS copies, any_value(company_name) AS company,
         any_value(skill_stacks) AS stack, any_value(job_posting_date) AS closing
  FROM postings GROUP BY posting_id, crawled_at
),
k AS (
  SELECT *, CAST(crawled_at AS DATE) AS day, {kind_sql("closing")} AS kind,
         crawled_at = min(crawled_at) OVER (PARTITION BY posting_id) AS is_new
  FROM d
),
days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM k
)
SELECT days.day, coalesce(sum(copies), 0) AS record_count, coalesce(sum(copies - 1), 0) AS repeat_count,
       count(*) FILTER (WHERE is_new) AS new_count, count(*) FILTER (WHERE NOT is_new) AS recrawl_count,
       count(*) FILTER (WHERE copies > 0 AND coalesce(company, '') = '') AS no_company_count,
       count(*) FILTER (WHERE copies > 0 AND coalesce(len(list_filter(stack, lambda x: coalesce(x, '') <> '')), 0) = 0) AS no_skill_count,
       count(*) FILTER (WHERE kind = 'invalid') AS bad_deadline_count
FROM days LEFT JOIN k USING (day) GROUP BY days.day"""

HARD_TO_FILL_SKILLS_SQL = _with(CURRENT_POSTINGS_CTE, DATED_CTE, MENTIONS_CTE, SETS_CTE).rstrip() + f""",
f AS (
  SELECT posting_id, {deadline_sql()} AS first_date FROM postings
  QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY crawled_at) = 1
),
p AS (
  SELECT posting_id, first_date, deadline,
         deadline_kind = 'always_open' OR coalesce(deadline > first_date, false) AS prolonged
  FROM f JOIN dl USING (posting_id) WHERE first_date IS NOT NULL
)
SELECT skill, count(*) AS posting_count, count(*) FILTER (WHERE prolonged) AS prolonged_count,
       count(*) FILTER (WHERE prolonged) / count(*) AS prolonged_share,
       avg(deadline - first_date) FILTER (WHERE prolonged) AS mean_extra_days
FROM p JOIN ps USING (posting_id) GROUP BY skill"""

COMPANY_PROFILES_SQL = _with(CURRENT_POSTINGS_CTE, DATED_CTE, MENTIONS_CTE, SETS_CTE).rstrip() + """,
c AS (
  SELECT company_name, count(*) AS posting_count,
         count(*) FILTER (WHERE deadline_kind = 'always_open') / count(*) AS always_open_share,
         count(*) FILTER (WHERE deadline_kind = 'dated') / count(*) AS dated_share,
         median(deadline - posted_on) AS median_days_open
  FROM dl WHERE company_name IS NOT NULL GROUP BY company_name
),
s AS (
  SELECT company_name, skill, count(*) AS n FROM ps JOIN cur USING (posting_id)
  WHERE company_name IS NOT NULL GROUP BY ALL
),
l AS (
  SELECT company_name, list(skill ORDER BY n DESC, skill) AS skills,
         list(n / posting_count ORDER BY n DESC, skill) AS skill_shares
  FROM s JOIN c USING (company_name) GROUP BY company_name
)
SELECT c.*, coalesce(skills, []) AS skills, coalesce(skill_shares, []) AS skill_shares
FROM c LEFT JOIN l USING (company_name)"""

MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH g AS (
  SELECT *, row_number() OVER w AS place, max(last_login) OVER (PARTITION BY lower(email)) AS latest,
         list(id) OVER (PARTITION BY lower(email)) AS ids
  FROM accounts WINDOW w AS (PARTITION BY lower(email) ORDER BY date_joined, id)
)
SELECT * EXCLUDE (place, latest, ids) REPLACE (lower(email) AS email, latest AS last_login),
       list_sort(list_filter(ids, lambda x: x <> id)) AS merged_ids
FROM g WHERE place = 1"""


def oracle_queries() -> dict[str, str]:
    """Query lambda name: DuckDB SQL."""
    return {
        "current_postings": CURRENT_POSTINGS_SQL,
        "load_postings": LOAD_POSTINGS_SQL,
        "parse_deadlines": PARSE_DEADLINES_SQL,
        "deadline_kind_counts": DEADLINE_KIND_COUNTS_SQL,
        "deadline_counts": DEADLINE_COUNTS_SQL,
        "deadline_histogram": DEADLINE_HISTOGRAM_SQL,
        "always_open_counts": ALWAYS_OPEN_COUNTS_SQL,
        "recently_closed": RECENTLY_CLOSED_SQL,
        "skill_leaderboard": SKILL_LEADERBOARD_SQL,
        "top_skills": TOP_SKILLS_SQL,
        "search_skills": SEARCH_SKILLS_SQL,
        "skill_summary": SKILL_SUMMARY_SQL,
        "skill_mentions": SKILL_MENTIONS_SQL,
        "cohort_sizes": COHORT_SIZES_SQL,
        "skill_cohorts": SKILL_COHORTS_SQL,
        "skill_location_counts": SKILL_LOCATION_COUNTS_SQL,
        "categorized_leaderboard": CATEGORIZED_LEADERBOARD_SQL,
        "category_demand": CATEGORY_DEMAND_SQL,
        "company_skill_demand": COMPANY_SKILL_DEMAND_SQL,
        "related_skills": RELATED_SKILLS_SQL,
        "skill_pair_counts": SKILL_PAIR_COUNTS_SQL,
        "popular_stacks": POPULAR_STACKS_SQL,
        "companion_skills": COMPANION_SKILLS_SQL,
        "suggested_skillsets": SUGGESTED_SKILLSETS_SQL,
        "demand_change": DEMAND_CHANGE_SQL,
        "leaderboard_change": LEADERBOARD_CHANGE_SQL,
        "skill_monthly_trend": SKILL_MONTHLY_TREND_SQL,
        "open_postings_daily": OPEN_POSTINGS_DAILY_SQL,
        "search_titles": SEARCH_TITLES_SQL,
        "count_titles": COUNT_TITLES_SQL,
        "like_titles": LIKE_TITLES_SQL,
        "search_postings": SEARCH_POSTINGS_SQL,
        "posting_history": POSTING_HISTORY_SQL,
        "normalize_registrations": NORMALIZE_REGISTRATIONS_SQL,
        "screen_registrations": SCREEN_REGISTRATIONS_SQL,
        "register_accounts": REGISTER_ACCOUNTS_SQL,
        "screen_updates": SCREEN_UPDATES_SQL,
        "match_accounts": MATCH_ACCOUNTS_SQL,
        "visible_profiles": VISIBLE_PROFILES_SQL,
        "search_accounts": SEARCH_ACCOUNTS_SQL,
        "duplicate_email_accounts": DUPLICATE_EMAIL_ACCOUNTS_SQL,
        "near_duplicate_postings": NEAR_DUPLICATE_POSTINGS_SQL,
        "crawl_quality": CRAWL_QUALITY_SQL,
        "hard_to_fill_skills": HARD_TO_FILL_SKILLS_SQL,
        "company_profiles": COMPANY_PROFILES_SQL,
    }
