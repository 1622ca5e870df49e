"""Leaked credentials in documents, with a random forest against false alarms.

A scan first takes everything that could be a credential: what is long enough
and has digits, what is assigned to a credential's name, and passwords in URLs.
A word without white space, such as minified JSON, can hold many. Most such values are harmless
in some corpora, so a random forest judges each by its length, its changes
between kinds of characters, how much of it dictionary words cover, the path it
comes from and the words next to it.

The forest learns from findings that people have labelled. Where there are
none, :func:`label_findings` labels those findings of the corpus that are
certain either way. All steps are DataFrame functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Name of a credential up to the sign that assigns its value.
_NAME = r"(?i:password|passwd|passphrase|(?<![a-z])pass|pwd|secret|token|api[_-]?key|(?:access|private)[_-]?key|(?<![a-z])auth|credential)(?:[_-]\w{0,20})?[\\\"']{0,2}"
#: A password in a URL, a value assigned to a credential's name, or a long run with a digit, in which dots may stand.
VALUE = (
    r"(?<=://[^\s:@/]{0,64}:)[^\s:@/\"'\\]+(?=@)"
    r"|(?<=" + _NAME + r"[:=]{1,2}[\\\"']{0,2})[^\s\"'`\\,;&<>(){}\[\]:=]{3,}[^\s\"'`\\,;&<>(){}\[\]:.]={0,2}"
    r"|(?<![A-Za-z0-9+/_\-])(?<![A-Za-z0-9+/_\-]\.)(?=[A-Za-z0-9+/_\-.]*\d)[A-Za-z0-9+/_\-][A-Za-z0-9+/_\-.]{10,}[A-Za-z0-9+/_\-]={0,2}"
)
#: Words that name a credential.
CREDENTIAL_WORDS = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|auth|credential|bearer)"
#: What precedes a password in a URL.
URL_USER = r"://[^\s:@/]*:$"
#: Words that name harmless identifiers.
HARMLESS_WORDS = r"(?i)(commit|sha\d*|md5|digest|checksum|hash|uuid|guid|etag|revision|version|build|order|invoice|isbn|card|phone)"
#: Paths that hold examples rather than working credentials.
EXAMPLE_PATHS = r"(?i)(test|example|sample|fixture|mock|demo|docs?)([/._-]|$)"
#: Formats that only credential issuers use.
ISSUED = r"^(AKIA[0-9A-Z]{16}|ASIA[0-9A-Z]{16}|gh[opsu]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9\-]{20,}|AIza[0-9A-Za-z_\-]{35})$"
#: Dictionary words that placeholders and identifiers are made of.
DICTIONARY = (
    "account", "admin", "browser", "build", "change", "client", "config", "content", "data", "default", "demo", "document",
    "download", "dummy", "example", "fake", "file", "foo", "bar", "image", "index", "insert", "item", "key", "language",
    "login", "message", "model", "name", "number", "page", "password", "placeholder", "post", "product", "public", "sample",
    "secret", "server", "service", "session", "staging", "system", "test", "this", "token", "upload", "user", "value",
    "version", "with", "xxxx", "your",
)
FEATURES = ("length", "changes", "digits", "capitals", "variety", "coverage", "example_path", "credential_near", "harmless_near")


def findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str | None = "source") -> DataFrame:
    """Everything that could be a credential: ``id_col, word`` (the place of its
    word in the text, from 0), ``value``, ``before`` (what precedes it in its
    word, back to the value before it, or the two words before as well),
    ``after`` (the next word) and ``path``. A word can have several findings.

    A value has at least 12 characters with a digit among them, or follows a
    credential's name or a URL's user name. Null and empty texts have no
    findings. Repeated rows are each searched.
    """
    words = F.split(F.translate(F.coalesce(F.col(text_col), F.lit("")), "\0", " "), r"\s+")
    rows = docs.select(
        F.col(id_col).alias("_id"),
        (F.col(path_col).cast("string") if path_col else F.lit(None).cast("string")).alias("path"),
        words.alias("_words"),
    )
    # Only words of the right kind leave the array, so prose never becomes rows.
    word_at = lambda place: F.coalesce(F.get("_words", place), F.lit(""))
    assigns = lambda w: w.contains(":") | w.contains("=")
    fits = lambda w, i: ((F.length(w) >= 12) & w.rlike(r"\d")) | assigns(w) | assigns(word_at(i - 1))
    places = F.filter(F.transform("_words", lambda w, i: F.when(fits(w, i), i)), lambda i: i.isNotNull())
    near = lambda n: word_at(F.col("word") + n)
    found = rows.withColumn("word", F.explode(places)).select("_id", "word", "path", near(0).alias("own"), near(-2).alias("b2"), near(-1).alias("b1"), near(1).alias("after"))
    # A name and its sign may be words of their own; the value's word is then read as if they were part of it.
    context = F.concat_ws(" ", "b2", "b1")
    name = (
        F.when(context.rlike(_NAME + r" ?[:=]{1,2}$"), F.lit("secret="))
        .when(F.col("b1").rlike(_NAME + "$") & F.col("own").rlike("^[:=]"), F.lit("secret"))
        .otherwise(F.lit(""))
    )
    # Every second part is a value.
    parts = F.split(F.regexp_replace(F.concat(name, "own"), f"({VALUE})", "\0$1\0"), "\0")
    found = found.withColumn("name", name).withColumn("parts", parts).where("size(parts) > 1")
    found = found.select("*", F.posexplode("parts").alias("part", "value")).where("part % 2 = 1")
    gap = F.get("parts", F.col("part") - 1)
    first = F.concat_ws(" ", "b2", "b1", F.expr("substr(parts[0], length(name) + 1)"))
    return found.select(
        F.col("_id").alias(id_col), "word", "value",
        F.when(F.col("part") == 1, first).otherwise(F.right(gap, F.lit(100))).alias("before"),
        "after", "path",
    )


def with_features(found: DataFrame) -> DataFrame:
    """Add the numbers that the forest sees, all from 0 to 1 except
    ``length``."""
    value, size = F.col("value"), F.length("value")
    share = lambda kept: F.length(F.regexp_replace(value, kept, "")) / size
    runs = F.regexp_replace(value, "[a-z]+|[A-Z]+|[0-9]+", "-")
    uncovered = F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), ""))
    flag = lambda column, pattern: F.coalesce(F.col(column), F.lit("")).rlike(pattern).cast("double")
    return found.withColumns(
        {
            "length": F.least(size, F.lit(200)).cast("double"),
            "changes": F.length(runs) / size,
            "digits": share("[^0-9]"),
            "capitals": share("[^A-Z]"),
            "variety": F.size(F.array_distinct(F.split(value, ""))) / size,
            "coverage": 1 - uncovered / size,
            "example_path": flag("path", EXAMPLE_PATHS),
            "credential_near": F.greatest(flag("before", CREDENTIAL_WORDS), flag("before", URL_USER)),
            "harmless_near": F.greatest(flag("before", HARMLESS_WORDS), flag("after", HARMLESS_WORDS)),
        }
    )


def label_findings(found: DataFrame) -> DataFrame:
    """Keep the findings whose nature is certain, with ``label`` 1 for issuers'
    formats and for mixed values assigned to a credential's name, and 0 for
    plain numbers, harmless identifiers and values made of dictionary words."""
    value = F.col("value")
    covered = F.length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")) <= F.length(value) / 2
    label = (
        F.when(value.rlike(ISSUED), 1)
        .when(value.rlike(r"^[0-9._\-/]+$") | covered, 0)
        .when((F.length(value) < 12) | ~value.rlike(r"\d"), None)
        .when(F.col("before").rlike(CREDENTIAL_WORDS[:-1] + r"""\w*["']?\s*[:=]+\s*["']?$)"""), 1)
        .when(F.col("before").rlike(HARMLESS_WORDS), 0)
    )
    return found.withColumn("label", label.cast("double")).where("label is not null")


def fit_forest(labelled: DataFrame, sample_rows: int = 20_000, trees: int = 20, depth: int = 6, seed: int = 5) -> PipelineModel | None:
    """Train the forest on labelled findings (columns of :func:`findings` and
    ``label``), at most ``sample_rows`` of them, chosen by a hash of value and
    context. None if they are all of one kind."""
    half = sample_rows // 2
    order = (F.xxhash64("value", "before", "after"), "value", "before")
    halves = [labelled.where(F.col("label") == kind).select("value", "before", "after", "path", "label").orderBy(*order).limit(half) for kind in (0, 1)]
    sample = with_features(halves[0].unionByName(halves[1]))
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(sample)


def judge_findings(found: DataFrame, forest: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """Add ``score``, the forest's share of votes for a credential, and
    ``secret``, whether it reaches ``threshold``. Without a forest every finding
    keeps a score of 1, so nothing is overlooked."""
    if forest is None:
        return found.withColumn("score", F.lit(1.0)).withColumn("secret", F.lit(True))
    judged = forest.transform(with_features(found)).withColumn("score", vector_to_array("probability")[1])
    return judged.select(*found.columns, "score", (F.col("score") >= threshold).alias("secret"))


def masked(text: Column | str, secrets: Column | str, mask: str = "[SECRET]") -> Column:
    """The text with every one of the values in the array ``secrets`` replaced;
    longer values go first, so that none is cut apart by another. Values of
    fewer than 12 characters are replaced only where they are whole words."""
    values = F.array_sort(F.col(secrets) if isinstance(secrets, str) else secrets, lambda a, b: F.length(b) - F.length(a))
    whole = lambda v: F.concat(F.lit(r"(?<![A-Za-z0-9])\Q"), v, F.lit(r"\E(?![A-Za-z0-9])"))
    replaced = lambda t, v: F.when(F.length(v) < 12, F.regexp_replace(t, whole(v), F.lit(mask))).otherwise(F.replace(t, v, F.lit(mask)))
    return F.aggregate(values, F.col(text) if isinstance(text, str) else text, replaced)
