import random
import re

import pytest
from pyspark.sql import functions as F

from tastelab.llm import jobs
from tastelab.llm.url_filter import apply_url_rules, create_rules_df
from tests.llm.brute_force import read_sample_rows
from tests.support import (
    assert_rows_equal,
    configured,
    create_df,
    get_physical_plan,
    rows_of,
)

RULES_SCHEMA = "verdict string, host string, path string"


def compute_expected_verdict(url: str | None, rules) -> tuple:
    host, path = (
        url_match.groups()
        if (url_match := re.search(r"://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), verdict, len(domain), domain + prefix)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
    return host, path, rule, verdict


def test_sample_verdicts_match_brute_force_without_python_udfs(spark, sample_tables):
    verdicts_df = jobs.url_verdicts(spark, sample_tables)
    pages = read_sample_rows(sample_tables, "pages", "page_id", "url")
    assert_rows_equal(
        rows_of(verdicts_df),
        [
            (page_id, *compute_expected_verdict(url, jobs.URL_RULES))
            for page_id, url in pages
        ],
    )
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", get_physical_plan(verdicts_df)
    )


def test_url_edge_cases_match_expected_verdicts(spark):
    # These URLs are synthetic.
    cases = [
        (
            "HTTP://A.Example.NET/en/x?q=/de/#y",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://badexample.com/de/", "badexample.com", "/de/", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        ("x://É.org/fr/?to=http://a.net/", "É.org", "/fr/", "org/fr/", "allow"),
        ("://net/\n", "net", "/\n", "net/", "block"),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            f"a://{'b.' * 50_000}net{'/c' * 50_000}",
            f"{'b.' * 50_000}net",
            "/c" * 50_000,
            "net/",
            "block",
        ),
    ]
    pages_df = create_df(spark, [case[:1] for case in cases], "url string").withColumns(
        {"host": F.lit(1), "best": F.lit(2)}
    )
    verdicts_df = apply_url_rules(pages_df, create_rules_df(spark, jobs.URL_RULES))
    assert_rows_equal(
        rows_of(verdicts_df, "url", "host", "path", "rule", "verdict", "best"),
        [(*case, 2) for case in cases],
    )


def test_shuffle_join_handles_hash_prefix_collisions_and_conflicting_rules(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_path_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(5)) for _ in range(400)
    ]
    urls = ["http://" + "".join(generate_host_and_path(8)) for _ in range(500)]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        verdicts_df = apply_url_rules(
            create_df(spark, zip(urls), "url string"),
            create_df(spark, rules, RULES_SCHEMA),
            prefix_bytes=1,
        )
        assert_rows_equal(
            rows_of(verdicts_df),
            [(url, *compute_expected_verdict(url, rules)) for url in urls],
        )


def test_empty_inputs_and_malformed_rules(spark):
    pages_df = create_df(spark, [("http://a.b/",)], "url string")
    assert rows_of(
        apply_url_rules(pages_df, create_rules_df(spark, []), default="block"),
        "rule",
        "verdict",
    ) == [(None, "block")]
    rules_df = create_df(
        spark,
        [("block", "B", None), (None, "a.b", "/"), ("allow", None, "/")],
        RULES_SCHEMA,
    )
    assert rows_of(apply_url_rules(pages_df, rules_df), "rule", "verdict") == [
        ("b", "block")
    ]
    assert rows_of(apply_url_rules(pages_df.limit(0), rules_df)) == []
    with pytest.raises(ValueError, match="deny"):
        apply_url_rules(pages_df, create_rules_df(spark, [("deny", "b", "/")]))
