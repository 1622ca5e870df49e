"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

POSTINGS_COLUMNS = [
    "posting_id",
    "company_name",
    "job_title",
    "skill_stacks",
    "job_posting_date",
    "location",
    "posted_on",
    "crawled_at",
]

POSTINGS_SCHEMA = T.StructType(
    [
        T.StructField("posting_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("job_title", T.StringType()),
        T.StructField("skill_stacks", T.ArrayType(T.StringType(), containsNull=True)),
        T.StructField("job_posting_date", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("posted_on", T.DateType()),
        T.StructField("crawled_at", T.TimestampNTZType()),
    ]
)

ACCOUNT_COLUMNS = [
    "id",
    "email",
    "username",
    "date_joined",
    "last_login",
    "is_admin",
    "is_active",
    "is_staff",
    "is_superuser",
    "profile_image",
    "hide_email",
]

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("date_joined", T.TimestampNTZType()),
        T.StructField("last_login", T.TimestampNTZType()),
        T.StructField("is_admin", T.BooleanType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("is_staff", T.BooleanType()),
        T.StructField("is_superuser", T.BooleanType()),
        T.StructField("profile_image", T.StringType()),
        T.StructField("hide_email", T.BooleanType()),
    ]
)

REGISTRATIONS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("is_superuser", T.BooleanType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

ACCOUNT_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("actor_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("profile_image", T.StringType()),
        T.StructField("hide_email", T.BooleanType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)

LOGIN_PROBES_SCHEMA = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("probed_at", T.TimestampNTZType()),
    ]
)

PROFILE_VIEWS_SCHEMA = T.StructType(
    [
        T.StructField("view_id", T.LongType()),
        T.StructField("viewer_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("viewed_at", T.TimestampNTZType()),
    ]
)

SKILL_CATEGORIES_SCHEMA = T.StructType(
    [
        T.StructField("skill", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "postings": POSTINGS_SCHEMA,
    "accounts": ACCOUNTS_SCHEMA,
    "registrations": REGISTRATIONS_SCHEMA,
    "account_updates": ACCOUNT_UPDATES_SCHEMA,
    "login_probes": LOGIN_PROBES_SCHEMA,
    "profile_views": PROFILE_VIEWS_SCHEMA,
    "skill_categories": SKILL_CATEGORIES_SCHEMA,
}

# Constants of the account model: field limits and the placeholder image path
# given to new accounts.
EMAIL_MAX_LENGTH = 60
USERNAME_MAX_LENGTH = 30
DEFAULT_PROFILE_IMAGE = "../static/bootstrap/default_profile.png"

# The closing-date text that marks a posting as always open ("상시").
ALWAYS_OPEN_TEXT = "상시"
