"""Test URL rules on known cases and trust propagation against a linear solve. Hosts are synthetic."""

import duckdb
import numpy as np
import pytest

from modelward.llm import jobs
from modelward.llm.jobs_sql import URL_RULE_MATCHES
from modelward.llm.link_graph import propagate_trust
from modelward.llm.url_filter import Rule, compute_host_scores, classify_urls
from tests.llm.support import to_multiset, table, with_conflicting_columns

PAGE_SCHEMA = "url string, html string"
LONG_URL_PART = "a.1:" * 100_000


def page(host: str, *targets: str) -> tuple:
    return f"https://{host}/", "".join(
        f"<A class=x HREF='//{target}/a'>" for target in targets
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        (
            "x://example.com/de/\n://b",
            "example.com",
            "/de/\n://b",
            "example.com/de/",
            "block",
        ),
        ("http://example.com?/de/", "example.com", "", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("http://casino.org/fr/", "casino.org", "/fr/", "org/fr/", "allow"),
        ("http://casino.org/en/", "casino.org", "/en/", None, "block"),
        ("http://a.net", "a.net", "", None, "block"),
        ("http://É.roads.planet/", "É.roads.planet", "/", None, "allow"),
        ("http://adult-education.test/", "adult-education.test", "/", None, "allow"),
        ("http://adult-slots.test/", "adult-slots.test", "/", None, "block"),
        (
            f"http://{LONG_URL_PART}.net/{LONG_URL_PART}",
            f"{LONG_URL_PART}.net",
            f"/{LONG_URL_PART}",
            "net/",
            "block",
        ),
        ("example.net/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = table(spark, [(case[0], None) for case in cases], PAGE_SCHEMA)
    pages_df = with_conflicting_columns(pages_df, "host", "verdict", "trust", "_node")
    classified_df = classify_urls(
        pages_df, jobs.URL_RULES, compute_host_scores(pages_df, jobs.URL_RULES)
    )
    assert to_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(cases)


def test_distrust_propagates_backward_and_trust_forward(spark):
    pages = [
        page("farm.test", "Casino.test", "farm.test"),
        page("feeder.test", "farm.test"),
        page("casino.test", "victim.test"),
        page("victim.test"),
        page("library.org", "review.test"),
        page("review.test", "casino.test"),
    ]
    pages_df = table(spark, pages, PAGE_SCHEMA)
    rules = [*jobs.URL_RULES, Rule("allow", "library.org")]
    classified_df = classify_urls(pages_df, rules, compute_host_scores(pages_df, rules))
    blocked_hosts = {
        row.host for row in classified_df.collect() if row.verdict == "block"
    }
    assert blocked_hosts == {"casino.test", "farm.test", "feeder.test"}


def test_large_link_farm_around_blocked_hub_is_blocked(session):
    farm_hosts = [f"farm{n}.test" for n in range(300)]
    pages = [page(host, "casino.test") for host in farm_hosts] + [
        page("casino.test", "poker.test"),
        page("feeder.test", farm_hosts[0]),
        page("portal.test", "casino.test", *(f"shop{n}.test" for n in range(9))),
    ]
    pages_df = table(session, pages, PAGE_SCHEMA)
    classified_rows = classify_urls(
        pages_df, jobs.URL_RULES, compute_host_scores(pages_df, jobs.URL_RULES)
    ).collect()
    assert {row.host for row in classified_rows if row.verdict == "allow"} == {
        "portal.test"
    }
    non_farm_exposures = {
        "casino.test": 1,
        "feeder.test": 0.85**2,
        "portal.test": 0.085,
    }
    exposures = {row.host: row.exposure for row in classified_rows}
    assert exposures == pytest.approx(
        dict.fromkeys(farm_hosts, 0.85) | non_farm_exposures
    )


def reference_trust_scores(
    edges: list, trusted: np.ndarray, blocked: np.ndarray, damping: float
) -> np.ndarray:
    """Compute each host's trust, distrust and exposure by solving three linear systems."""
    adjacency = np.zeros((len(trusted),) * 2)
    identity = np.eye(len(trusted))
    adjacency[tuple(np.transpose(edges))] = 1
    np.fill_diagonal(adjacency, 0)
    forward, backward = (
        damping * m / m.sum(axis=1)[:, None].clip(1) for m in (adjacency, adjacency.T)
    )
    systems = (
        (forward.T, trusted),
        (backward.T, blocked),
        ((1 - blocked)[:, None] * forward, blocked),
    )
    return np.column_stack(
        [np.linalg.solve(identity - transition, seeds) for transition, seeds in systems]
    )


def test_scores_match_personalised_pagerank(cramped):
    rng = np.random.default_rng(0)
    n_hosts = 30
    damping = 0.2
    edges = [
        *rng.integers(n_hosts, size=(60, 2)).tolist(),
        *([n, 0] for n in range(n_hosts)),
    ]
    links = [(str(src), str(dst)) for src, dst in edges * 2] + [(None, "1")]
    seeds_df = table(
        cramped, [("1", 1, 0), ("0", None, 1)], "host string, trust int, distrust int"
    )
    scores_df = propagate_trust(
        table(cramped, links, "source string, target string"), seeds_df, damping, 2e-5
    )
    actual = np.zeros((n_hosts, 3))
    for host, *values in scores_df.collect():
        actual[int(host)] = values
    assert actual == pytest.approx(
        reference_trust_scores(edges, *np.eye(n_hosts)[[1, 0]], damping), abs=2e-5
    )


def test_job_matches_reference_scores_on_linked_pages(spark, tmp_path):
    hosts = ["example.net", "bad.net", "adult-news.test", "farm.org"]
    hosts += [f"site{n}.test" for n in range(56)]
    rng = np.random.default_rng(1)
    # Random links among the first 30 hosts, plus a chain from the last host to farm.org.
    edges = [
        (src, dst) for src, dst in rng.integers(30, size=(70, 2)).tolist() if src != 3
    ]
    edges += [(3, 1), (30, 3), *((n + 1, n) for n in range(30, 59))]
    host_formats = "{}", "{}:8080", "me@{}.", "{}:"
    rows = [
        page(hosts[src], host_formats[(src + dst) % 4 - 3].format(hosts[dst]))
        for src, dst in edges
    ]
    rows += [(f"http://{host}:80", "<a " * 50_000) for host in hosts]
    pages_df = table(spark, rows, PAGE_SCHEMA).selectExpr(
        "monotonically_increasing_id() AS page_id", "*"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")

    seeds = np.eye(len(hosts))
    expected = dict(
        zip(
            hosts,
            reference_trust_scores(edges, seeds[0], seeds[1] + 0.15 * seeds[2], 0.85),
        )
    )
    verdicts = {}
    for row in jobs.url_verdicts(spark, str(tmp_path)).filter("path = ''").collect():
        trust, *risk_scores = expected[host := row.host.removesuffix(":80")]
        assert [row.trust, row.distrust, row.exposure] == pytest.approx(
            expected[host], abs=1e-3
        )
        assert (row.verdict == "block") == (max(risk_scores) > max(trust, 0.25))
        verdicts[host] = row.verdict
    assert verdicts["farm.org"] == "block" and expected[hosts[-1]][2] > 5e-3
    assert len(verdicts) == 60 and 10 <= list(verdicts.values()).count("block") <= 40


def test_empty_input_without_rules_returns_no_rows(spark):
    pages_df = table(spark, [], PAGE_SCHEMA)
    assert (
        classify_urls(
            pages_df, [], compute_host_scores(pages_df, [], suspect_words=[])
        ).collect()
        == []
    )


def test_job_applies_same_rules_as_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(URL_RULE_MATCHES).fetchall()
    rule_match_exprs = (
        "page_id",
        "host",
        "path",
        "rule",
        "if(rule IS NULL, NULL, verdict)",
    )
    assert to_multiset(
        jobs.url_verdicts(spark, sample_dir).selectExpr(*rule_match_exprs)
    ) == to_multiset(expected)
