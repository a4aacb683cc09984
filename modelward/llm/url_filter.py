"""URL filtering by explicit allow/block rules, falling back to host scores from the link graph."""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelward.functions.sql import unique_column_name, named
from modelward.llm.columns import column, sanitize_text
from modelward.llm.link_graph import propagate_trust
from modelward.operators.joins import lookup_join
from modelward.workspace import scratch_scope, write_scratch_table

# Hostname keywords that indicate gambling, pharma spam, adult and advertising sites.
BLOCKED_KEYWORDS = (
    "ads adserver bets betting casino cialis pills poker porn viagra warez xxx".split()
)
# Keywords that legitimate sites also use. One match adds too little distrust to block a host.
SUSPICIOUS_KEYWORDS = "adult bet escort lottery slots".split()
SUSPICIOUS_KEYWORD_DISTRUST = 0.15

# For scale: a blocked seed has distrust 1, and a host that is its only backlink has 0.85. A host
# that links only to blocked seeds has exposure 0.85, regardless of how many others link to them.
MAX_DISTRUST = 0.25

_SCORE_COLUMNS = "trust", "distrust", "exposure"
_HREF_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule's name in the output, such as 'example.org/en/'."""
        return self.host + self.path

    def covers(self, host: Column) -> Column:
        """Return whether ``host`` is the rule's host or one of its subdomains."""
        return (host == self.host) | host.endswith(f".{self.host}")


def extract_host(url: str) -> Column:
    """Extract the text from the first '://' to '/', '?' or '#', ASCII-lowercased; empty if none."""
    return _lower_ascii(F.regexp_extract(sanitize_text(url), "://([^/?#]*)", 1))


def extract_path(url: str) -> Column:
    """Extract the URL path without the query or fragment; empty if there is no host."""
    return F.regexp_extract(sanitize_text(url), "://[^/?#]*([^?#]*)", 1)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host to get its link graph key."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*+)?\z", "")


def extract_host_links(
    pages_df: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return ``source, target`` host edges for the absolute links on pages that have a host."""
    targets = F.array_distinct(
        F.regexp_extract_all(sanitize_text(html), F.lit(_HREF_HOST_PATTERN), 1)
    )
    links_df = pages_df.select(
        *named(source=normalize_host(extract_host(url)), target=F.explode(targets))
    )
    links_df = links_df.withColumn(
        "target", normalize_host(_lower_ascii(F.col("target")))
    )
    return links_df.filter("source != '' AND target != ''")


def compute_host_scores(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    url: str = "url",
    html: str = "html",
    suspect_words: Sequence[str] = BLOCKED_KEYWORDS,
    ambiguous_words: Sequence[str] = SUSPICIOUS_KEYWORDS,
) -> DataFrame:
    """Propagate ``trust`` and ``distrust`` over the link graph from seeds derived from the rules.

    A host is a trusted seed if a rule allows any path on it and no rule for the same or a more
    specific domain blocks its root. Allow rules on a top-level domain do not seed trust. Other
    hosts are blocked seeds if the rules block their root or their name contains one of
    ``suspect_words``; each match in ``ambiguous_words`` adds a small amount of distrust. Hosts that
    appear only as link targets are also scored.
    """
    host = F.col("host")

    def count_keywords(keywords: Sequence[str]) -> Column:
        keyword_array = F.lit(list(keywords)).cast("array<string>")
        return F.size(F.array_intersect(F.split(host, "[^a-z]+"), keyword_array))

    def is_seed_rule(rule: Rule) -> bool:
        return rule.path == "/" if rule.verdict == "block" else "." in rule.host

    seed_rules = sorted(
        filter(is_seed_rule, rules), key=lambda rule: rule.verdict == "allow"
    )
    verdict = _longest_matching_rule(
        [rule._replace(path="/") for rule in seed_rules], host, F.lit("/")
    ).verdict
    keyword_score = F.least(
        count_keywords(suspect_words)
        + SUSPICIOUS_KEYWORD_DISTRUST * count_keywords(ambiguous_words),
        F.lit(1),
    )
    is_blocked = _longest_matching_rule(rules, host, F.lit("/")).verdict == "block"
    seed_cols = named(
        trust=F.when(verdict == "allow", 1.0),
        distrust=F.when(verdict == "allow", 0.0)
        .when(is_blocked, 1.0)
        .otherwise(keyword_score),
    )
    with scratch_scope() as keep:
        links_df = write_scratch_table(extract_host_links(pages_df, url, html))
        hosts_df = pages_df.select(
            normalize_host(extract_host(url)).alias("host")
        ).union(links_df.select("target"))
        return keep(
            propagate_trust(links_df, hosts_df.distinct().select("host", *seed_cols))
        )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    scores_df: DataFrame,
    url: str = "url",
    max_distrust: float = MAX_DISTRUST,
) -> DataFrame:
    """Add ``host, path, rule, verdict, trust, distrust, exposure``, replacing existing columns.

    The longest matching rule determines the verdict, with ties going to the first. If no rule
    matches, a host is blocked when its distrust or exposure from ``compute_host_scores`` exceeds
    both ``max_distrust`` and its trust. A URL that is NULL or lacks '://' has an empty host and
    path, and is allowed. URLs and pages are never truncated. All rows are preserved, and an empty
    input returns no rows.
    """
    parsed_df = pages_df.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    ).drop(*_SCORE_COLUMNS)
    join_key = unique_column_name(parsed_df, "_node")
    keyed_df = parsed_df.withColumn(join_key, normalize_host(F.col("host")))
    joined_df = lookup_join(
        keyed_df, scores_df.withColumnRenamed("host", join_key), [join_key], "left"
    )
    score_cols = {name: F.coalesce(name, F.lit(0.0)) for name in _SCORE_COLUMNS}
    risk_score = F.greatest(score_cols["distrust"], score_cols["exposure"])
    is_high_risk = (risk_score > max_distrust) & (risk_score > score_cols["trust"])
    graph_verdict = F.when(is_high_risk, "block").otherwise("allow")
    rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    verdict = F.coalesce(rule["verdict"], graph_verdict)
    result_cols = named(rule=rule["name"], verdict=verdict, **score_cols)
    return joined_df.select(
        *map(column, parsed_df.drop("rule", "verdict").columns), *result_cols
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return a ``name, verdict`` struct for the longest matching rule, or NULL if none matches."""
    matches = (
        F.when(
            rule.covers(host) & path.startswith(rule.path),
            F.struct(*named(name=F.lit(rule.name), verdict=F.lit(rule.verdict))),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
