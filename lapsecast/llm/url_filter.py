"""URL allowlists and blocklists, indexed by token so that each URL is tested against only a few rules.

A pattern is a host, optionally followed by a path: ``example.org/en/``. It matches that host and all of its
subdomains if the URL's path starts with the pattern's path; a pattern without a host matches every host. In
either part, ``*`` matches any sequence of characters and ``^`` matches an alphanumeric token boundary.

Each rule is indexed by one token that every matching URL must contain, choosing the rarest among the URLs.
URLs are joined to candidate rules on that token, and only the candidates' regular expressions are evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
)

from lapsecast.llm.expressions import ascii_lower
from lapsecast.operators.joins import lookup_join, salted_lookup_join
from lapsecast.sources.workspace import materialize, temporary_tables

RULE_SCHEMA = "pattern string, action string, priority int"

_TOKEN_PATTERN = "[A-Za-z0-9]+"
_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# A pattern token delimited on both sides, so neither a wildcard nor the open end of the path can extend it.
_DELIMITED_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
# Added to every URL's tokens; used as the index key for rules that have no delimited token.
_CATCH_ALL_TOKEN = ""


def filter_urls(
    pages: DataFrame, rules: DataFrame, default_action: str = "allow"
) -> DataFrame:
    """Match each page's ``url`` against ``rules``, a table of any size with schema :data:`RULE_SCHEMA`.

    Matching rules are ranked by highest priority, then longest pattern, with ``block`` winning ties.
    Returns ``page_id``, ``url``, ``host``, ``path``, the best rule's ``pattern`` and ``priority`` (null
    if no rule matches) and the ``verdict``: that rule's action, falling back to ``default_action``.

    Produces one output row per input row, including duplicates and rows with a null id. A null URL, or one
    without ``://``, has an empty host and path. Rules with a null pattern or action are ignored, a null
    priority is treated as 0, and extra columns in either table are ignored. Long URLs are not truncated.
    Empty ``pages`` gives an empty result, and with empty ``rules`` every verdict is the default.
    """
    url_regex = "(?s)://([^/?#]*)([^?#]*)"
    url = coalesce("url", lit(""))
    parsed_df = pages.select(
        "page_id",
        "url",
        ascii_lower(regexp_extract(url, url_regex, 1)).alias("host"),
        regexp_extract(url, url_regex, 2).alias("path"),
    ).withColumn("address", concat("host", "path"))

    with temporary_tables(pages.sparkSession) as keep:
        addresses_df = materialize(parsed_df.select("address").distinct())
        tokens_df = addresses_df.select(
            "address", explode(_tokens(col("address"), _TOKEN_PATTERN)).alias("token")
        )
        candidates_df = salted_lookup_join(
            tokens_df,
            materialize(index_rules(rules, tokens_df)),
            ["token"],
            ["address"],
            "inner",
        )
        precedence = struct(
            "priority", length("pattern"), col("action") == "block", "pattern", "action"
        )
        matches_df = candidates_df.where(regexp_like("address", "regex"))
        best_rules_df = matches_df.groupBy("address").agg(
            F.max(precedence).alias("rule")
        )
        best_rules_df = keep(
            best_rules_df.select(
                "address", "rule.pattern", "rule.priority", "rule.action"
            )
        )

    joined_df = salted_lookup_join(parsed_df, best_rules_df, ["address"], ["page_id"])
    verdict = coalesce("action", lit(default_action)).alias("verdict")
    return joined_df.select(
        "page_id", "url", "host", "path", "pattern", "priority", verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its ``regex`` and its least frequent ``token`` in ``url_tokens``."""
    host = ascii_lower(regexp_extract("pattern", "^[^/]*", 0))
    path = regexp_extract("pattern", "(?s)/.*", 0)
    host_regex = when(host == "", "[^/]*").otherwise(
        concat(lit(r"(?:[^/]*\.)?"), _pattern_to_regex(host, "[^/]*"))
    )
    rule_tokens_df = rules.dropna(subset=["pattern", "action"]).select(
        "pattern",
        "action",
        coalesce("priority", lit(0)).alias("priority"),
        concat(
            lit("(?s)^"), host_regex, lit("(?![^/])"), _pattern_to_regex(path, ".*")
        ).alias("regex"),
        explode(_tokens(concat(host, lit("/"), path), _DELIMITED_TOKEN_PATTERN)).alias(
            "token"
        ),
    )
    counts_df = lookup_join(
        rule_tokens_df,
        url_tokens.groupBy("token").agg(count("*").alias("urls")),
        ["token"],
    )
    sort_key = struct(
        col("token") == _CATCH_ALL_TOKEN, coalesce("urls", lit(0)), "token"
    )
    return counts_df.groupBy("pattern", "action", "priority", "regex").agg(
        min_by("token", sort_key).alias("token")
    )


def _tokens(text: Column, token_regex: str) -> Column:
    return array_union(
        regexp_extract_all(text, lit(token_regex), 0), array(lit(_CATCH_ALL_TOKEN))
    )


def _pattern_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return replace(
        replace(escaped, lit("^"), lit(_BOUNDARY_PATTERN)),
        lit("*"),
        lit(wildcard_regex),
    )
