"""Trie lookup selects the same URL rule as a brute-force search. All URLs are synthetic."""

import random

import duckdb
import pytest

from forecourt.llm import queries
from forecourt.llm.urls import ALLOW, BLOCK, classify_urls
from forecourt.sources.tables import create_local_df
from tests.llm.support import preserves_other_columns, with_conflicting_columns
from tests.support import to_multiset, final_plan


def judge(spark, urls: list, rules: list[tuple], **options) -> list[tuple]:
    pages_df = with_conflicting_columns(
        create_local_df(spark, enumerate(urls), "page_id int, url string"), "rule"
    )
    rules_df = with_conflicting_columns(
        create_local_df(spark, rules, "host string, path string, verdict string")
    )
    actual = sorted(classify_urls(pages_df, rules_df, **options).collect())
    assert preserves_other_columns(actual)
    return [(row.host, row.path, row.rule, row.verdict) for row in actual]


def test_matches_hosts_by_whole_labels_and_paths_by_prefix(spark):
    long_path = "/es/" + "x/" * 50_000
    expected = {
        "http://A.Example.ORG/en/17?x=/es/": (
            "a.example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/2#1": ("example.org", "/en/2", "org/", ALLOW),
        "http://example.org/es": ("example.org", "/es", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        f"://example.org{long_path}": (
            "example.org",
            long_path,
            "example.org/es/",
            BLOCK,
        ),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", ALLOW),
        "http://example.org?next=http://a.com/de/": ("example.org", "", None, ALLOW),
        "http://Ä.com:80/de/\n": ("Ä.com:80", "/de/\n", None, ALLOW),
        "example.com/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    ignored_rules = [
        (None, "/", BLOCK),
        ("org", None, BLOCK),
        ("example.org", "/", None),
    ]
    assert (
        judge(spark, [*expected] * 2, queries.URL_RULES + ignored_rules)
        == [*expected.values()] * 2
    )


@pytest.mark.parametrize(
    "trie_characters", [300, 10**6], ids=["several tries", "one trie"]
)
def test_rule_precedence_matches_brute_force(spark, trie_characters):
    rng = random.Random(2)

    def generate_host_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randrange(4)))
        return host, "".join(["/", *rng.choices("xy/", k=5)][: rng.randrange(6)])

    rules = [(*generate_host_path(), rng.choice([ALLOW, BLOCK])) for _ in range(160)]
    host_paths = [generate_host_path() for _ in range(600)]
    expected = []
    for host, path in host_paths:
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if (not h or f".{host}".endswith(f".{h}")) and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=(BLOCK, None))
        expected.append((host, path, rule, verdict))
    urls = [f"http://{host}{path}" for host, path in host_paths]
    assert (
        judge(spark, urls, rules, default=BLOCK, trie_characters=trie_characters)
        == expected
    )


def test_empty_tables(spark):
    assert judge(spark, [], queries.URL_RULES) == []
    assert judge(spark, ["http://a.org/"], []) == [("a.org", "/", None, ALLOW)]


def test_query_matches_reference_sql_without_shuffling_or_reading_html(
    spark, data_root
):
    conn = duckdb.connect()
    conn.read_parquet(str(data_root / "sf0.1" / "pages.parquet")).create_view("pages")
    result_df = queries.url_verdicts(spark, str(data_root / "sf0.1"))
    assert to_multiset(result_df.collect()) == to_multiset(
        conn.execute(queries.URL_VERDICTS_SQL).fetchall()
    )
    plan = final_plan(result_df)
    assert "Exchange" not in plan and "html" not in plan
