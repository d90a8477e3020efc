"""URL filtering with allow and block rules, using only built-in Spark functions.

Evaluating every rule against every URL would be O(rules * URLs). Instead, each rule is indexed by the
rarest complete token that a matching URL must contain. A URL's tokens look up a few candidate rules
in this inverted index, and only their regular expressions are evaluated.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    xxhash64,
)

from coinshoal.functions.sql_text import aliased_exprs
from coinshoal.operators.skew import lookup
from coinshoal.sources.scratch import snapshot

RULES_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

_MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_RULE = 64
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Rules without a complete token are indexed by the empty token, which every URL produces.
_URL_TOKEN_PATTERN = r"\A|[A-Za-z0-9]+"
_WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"


def _ascii_lower_sql(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _wildcard_to_regex_sql(pattern: str, wildcard_regex: str) -> str:
    escaped = rf"regexp_replace({pattern}, r'[\p{{Punct}}&&[^*]]', r'\\$0')"
    return f"regexp_replace({escaped}, '[*]+', '{wildcard_regex}')"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, best matching ``rule``, ``verdict`` and ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path
    continues to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` follows ``RULES_SCHEMA``. A rule matches its host and all subdomains when its path is a prefix
    of the URL's path. ``*`` matches any characters within the host or within the path; a null or empty host
    or path matches everything. A rule's name is its host and path concatenated. The longest name takes
    precedence, then block over allow, then the alphabetically last name. If no rule matches, ``rule`` is null
    and the verdict is ``default``. Rules with a null verdict are ignored; an unknown verdict raises ``ValueError``.

    Rows are deduplicated on ``page_id`` and ``url``, treating nulls as equal. Other columns are ignored, and
    either table may be empty.
    """
    compiled = snapshot(
        _compile_rules(rules),
        n_bytes=expr(
            f"coalesce(sum(octet_length(rule) + octet_length(regex) + {_BYTES_PER_RULE}), 0)"
        ),
        n_unknown=count_if(~col("verdict").isin(*VERDICTS)),
    )
    if compiled.measures["n_unknown"] or default not in VERDICTS:
        raise ValueError(f"a verdict must be one of {VERDICTS}")

    def broadcast_if_small(df: DataFrame) -> DataFrame:
        return (
            broadcast(df)
            if compiled.measures["n_bytes"] <= _MAX_BROADCAST_BYTES
            else df
        )

    url_part_sql = (
        f"regexp_extract(coalesce(url, ''), '{_HOST_AND_PATH_PATTERN}', {{}})".format
    )
    urls = pages.select(
        "page_id",
        "url",
        *aliased_exprs(host=_ascii_lower_sql(url_part_sql(1)), path=url_part_sql(2)),
    )
    url_tokens = _explode_token_hashes(
        urls, f"regexp_extract_all(concat('/', host, path), r'{_URL_TOKEN_PATTERN}', 0)"
    )
    rule_tokens = _explode_token_hashes(
        compiled.frame, "IF(size(tokens) > 0, tokens, array(''))"
    ).drop("tokens")

    matched_tokens = lookup(
        url_tokens.select("token"),
        broadcast_if_small(rule_tokens.select("token").distinct()),
        "token",
        "left_semi",
    )
    rule_token_counts = lookup(
        rule_tokens,
        broadcast_if_small(
            matched_tokens.groupBy("token").agg(count("*").alias("n_urls"))
        ),
        "token",
        "left",
    )
    rule_index = rule_token_counts.groupBy("rule", "verdict", "regex").agg(
        *aliased_exprs(token="min_by(token, (coalesce(n_urls, 0), token))")
    )

    match_sql = "regexp_like(concat(host, '#', path), regex)"
    best_match_aggs = aliased_exprs(
        best=f"max(IF({match_sql}, struct(length(rule) AS size, verdict, rule), NULL))"
    )
    best_matches = (
        lookup(url_tokens, broadcast_if_small(rule_index), "token", "left")
        .groupBy(urls.columns)
        .agg(*best_match_aggs)
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return best_matches.select("page_id", "host", "path", "best.rule", verdict, "url")


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Build each rule's name, complete tokens and regex for ``host#path``. Hosts and paths never contain ``#``."""
    normalised = rules.filter("verdict IS NOT NULL").select(
        "verdict",
        *aliased_exprs(
            host=_ascii_lower_sql("coalesce(host, '')"), path="coalesce(path, '')"
        ),
    )
    host_regex_sql = f"IF(host = '', '[^#]*', concat('(?:[^#]*[.])?', {_wildcard_to_regex_sql('host', '[^#]*')}))"
    return normalised.select(
        "verdict",
        *aliased_exprs(
            rule="concat(host, path)",
            regex=rf"concat(r'(?s)\A', {host_regex_sql}, '#', {_wildcard_to_regex_sql('path', '.*')})",
            # The path is a prefix, so its last token is complete only if a separator follows it.
            tokens=f"regexp_extract_all(concat(host, '#', path, '*'), '{_WHOLE_TOKEN_PATTERN}', 0)",
        ),
    )


def _explode_token_hashes(df: DataFrame, tokens: str) -> DataFrame:
    """Explode each row into the hashes of its distinct tokens. A hash collision only adds a candidate rule."""
    return df.selectExpr("*", f"explode(array_distinct({tokens})) AS token").withColumn(
        "token", xxhash64("token")
    )
