import random

import pytest

from salesmill.llm.queries import URL_RULES
from salesmill.llm.urls import UrlRules
from tests.compare import assert_same_rows, collect_rows
from tests.llm.brute_force import url_verdict
from tests.llm.corpus import make_documents, with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"
VERDICT_COLUMNS = ("host", "path", "rule", "verdict")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.NET/en/x?y": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://example.com/de/#a://org/fr/": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "example.net/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        make_documents(
            spark, [(url, "old") for url in expected], "url string, verdict string"
        )
    )
    verdicts_df = UrlRules(make_documents(spark, URL_RULES, RULES_SCHEMA)).judge(
        pages_df
    )
    assert_same_rows(
        verdicts_df.select("url", *VERDICT_COLUMNS, "key"),
        [(url, *row, "mine") for url, row in expected.items()],
    )


@pytest.mark.parametrize("digest_bits, shard_bytes", [(64, 1 << 20), (3, 1500)])
def test_verdicts_match_brute_force_with_sharding_and_hash_collisions(
    spark, digest_bits, shard_bytes
):
    rng = random.Random(2)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "bb", "é"], k=rng.randint(1, 4)))
        return host, "".join(
            f"/{segment}" for segment in rng.choices(["x", "ü", ""], k=rng.randrange(4))
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = ["s://{}{}".format(*generate_host_and_path()) for _ in range(500)] + [
        "s://" + "a." * 50_000 + "bb/" + "x" * 100_000
    ]
    rule_index = UrlRules(
        make_documents(
            spark, [*rules, (None, "/", "block"), ("a", "/", None)], RULES_SCHEMA
        ),
        shard_bytes,
        digest_bits,
    )
    verdicts_df = rule_index.judge(
        make_documents(spark, [(url,) for url in urls], "url string")
    )
    assert_same_rows(
        verdicts_df.select("url", *VERDICT_COLUMNS),
        [(url, *url_verdict(url, rules)) for url in urls],
    )


def test_handles_empty_rules_and_empty_input(spark):
    rules = UrlRules(make_documents(spark, [], RULES_SCHEMA))
    verdicts_df = rules.judge(
        make_documents(spark, [("s://a/",)], "url string"), "block"
    )
    assert collect_rows(verdicts_df, "rule", "verdict") == [(None, "block")]
    assert rules.judge(make_documents(spark, [], "url string")).count() == 0
