"""URL filtering by domain rules and a weighted vocabulary.

Rules allow or block hosts and paths outright. A URL that no rule fits is
judged by its words: one Aho-Corasick pass finds all vocabulary terms in it,
matches inside longer words are discarded, and the weights of the distinct
terms left are added up. A strict term weighs enough to reject a URL alone;
soft terms reject it only together.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that reject a URL on their own.
STRICT_TERMS = (
    "casino", "camgirls", "escorts", "hentai", "jackpot", "nsfw", "porn", "porno", "sexcam", "slots", "viagra", "warez", "xxx",
)
#: Terms that reject a URL when at least two different ones occur.
SOFT_TERMS = (
    "adult", "ads", "banner", "bet", "bonus", "cheap", "click", "crack", "dating", "escort", "free", "girls", "keygen",
    "loan", "nude", "pills", "poker", "popup", "promo", "sex", "sponsor", "torrent", "track", "tracker", "win",
)
#: Weight at which a URL is rejected.
LIMIT = 1.0
VOCABULARY = {**dict.fromkeys(SOFT_TERMS, LIMIT / 2), **dict.fromkeys(STRICT_TERMS, LIMIT)}


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host and path of a URL. The host runs from the first ``://`` to the next
    ``/``, ``?``, ``#`` or the end, with A-Z in lower case; the path follows it
    up to ``?``, ``#`` or the end. Both are empty for null and without ``://``."""
    text = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 2)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: str, path: str, rules: Mapping[str, str]) -> str | None:
    """The longest rule that covers the host or a parent domain of it and
    begins the path; of equally long ones, the first by name."""
    best = None
    by_host = host
    while by_host:
        for end in range(1, len(path) + 1):
            rule = by_host + path[:end]
            if rule in rules and (best is None or (-len(rule), rule) < (-len(best), best)):
                best = rule
        by_host = by_host.partition(".")[2]
    return best


def found_terms(url: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Vocabulary terms that stand in the URL as whole words: no letter or
    digit touches either end."""
    text = url.lower()
    found = set()
    for last, term in automaton.iter(text):
        first = last - len(term) + 1
        if not (first and text[first - 1].isalnum()) and not text[last + 1 : last + 2].isalnum():
            found.add(term)
    return found


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]] = (),
    vocabulary: Mapping[str, float] = VOCABULARY,
    limit: float = LIMIT,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Judge every row's URL: ``id_col, host, path, rule, verdict, terms,
    weight``.

    ``rules`` are (verdict, rule) pairs such as ``("block", "example.org/es/")``:
    a host, which stands for all its subdomains too, followed by the start of a
    path. The longest fitting rule decides the verdict, ``allow`` or ``block``;
    without one, the URL is blocked if the distinct terms found weigh at least
    ``limit``. Rules and vocabulary are sent to every task, so they are lists
    that people maintain, not tables.

    A null or empty URL has an empty host and path, no terms, and is allowed.
    Repeated rows are each judged. Other columns are ignored.
    """
    verdicts = {rule: verdict for verdict, rule in rules}
    weights = dict(vocabulary)

    def judge(batches):
        automaton = ahocorasick.Automaton()
        longest = max(map(len, (r.partition("/")[2] for r in verdicts)), default=0) + 1
        for term in weights:
            automaton.add_word(term, term)
        if weights:
            automaton.make_automaton()
        for batch in batches:
            rows = []
            for url, host, path in zip(batch["url"], batch["host"], batch["path"], strict=True):
                rule = fitting_rule(host, path[:longest], verdicts)
                terms = sorted(found_terms(url, automaton)) if url and weights else []
                weight = float(sum(weights[t] for t in terms))
                rows.append((rule, verdicts.get(rule) or ("block" if weight >= limit else "allow"), terms, weight))
            yield pd.concat([batch[["id", "host", "path"]], pd.DataFrame(rows, columns=["rule", "verdict", "terms", "weight"], index=batch.index)], axis=1)

    host, path = url_parts(url_col)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(judge, f"id {kind}, host string, path string, rule string, verdict string, terms array<string>, weight double").withColumnRenamed("id", id_col)
