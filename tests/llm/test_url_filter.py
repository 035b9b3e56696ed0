import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import physical_plan
from tests.support import assert_matches_sql, assert_rows
from tillstock.llm import queries, sql
from tillstock.llm.url_filter import (
    Shards,
    _find_longest_match,
    build_index,
    classify_urls,
)
from tillstock.runtime.literals import create_literal_df


def rule_table(spark, rules):
    return create_literal_df(spark, rules, "host string, path string, verdict string")


def make_pages(spark, urls):
    df = create_literal_df(spark, [(url,) for url in urls], "url string")
    return df.withColumns(
        {name: F.lit("stale") for name in ("host", "rule", "verdict")}
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    # Synthetic URLs under reserved example domains.
    expected = [
        (
            "http://a.example.com/en/1?x=/",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "HTTP://WWW.Example.COM/en/#a",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
        ("a\n://É.net/fr/\n://b", "É.net", "/fr/\n://b", "net/fr/", "block"),
        ("://net/es/", "net", "/es/", "net/es/", "block"),
        ("://net/es/", "net", "/es/", "net/es/", "block"),
        (
            f"://{'a.' * 50_000}net/es/",
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        ("example.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    index = build_index(rule_table(spark, queries.URL_RULES))
    classified_df = classify_urls(
        make_pages(spark, [row[0] for row in expected]), index
    )
    assert_rows(classified_df, "url host path rule verdict", expected)
    assert "Exchange" not in physical_plan(classified_df)


@pytest.mark.parametrize(("digest_bits", "room"), [(3, 10**6), (64, 10**6), (64, 1000)])
def test_matches_brute_force_with_shards_hash_collisions_and_join_fallback(
    spark, digest_bits, room
):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "cc"], k=rng.randint(1, 4)))
        return host, "".join(rng.choices(["/", "/x", "/é"], k=rng.randint(0, 3)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(60)
    }
    expected = []
    for host, path in (generate_host_and_path() for _ in range(400)):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                f"s://{host}{path}",
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )

    rules_df = rule_table(spark, [(*rule, verdict) for rule, verdict in rules.items()])
    index = build_index(
        rules_df, rules_per_shard=20, digest_bits=digest_bits, max_shipped_bytes=room
    )
    assert len(index.shards.file_names) == 3 if room > 1000 else index.shards is None
    classified_df = classify_urls(
        make_pages(spark, [row[0] for row in expected]), index, default="block"
    )
    assert_rows(classified_df, "url rule verdict", expected)


def test_lookup_probes_only_indexed_domain_prefix_lengths_within_path(
    spark, monkeypatch
):
    rules = [(f"h{n % 50}.test", "/" * n, "block") for n in range(150)]
    index = build_index(rule_table(spark, rules))
    requested_keys = []
    original_look_up = Shards.look_up

    def spy_look_up(shards, keys, column):
        requested_keys.append(sorted(keys))
        return original_look_up(shards, keys, column)

    monkeypatch.setattr(Shards, "look_up", spy_look_up)
    _find_longest_match(
        ["a.h1.test", "other.test"], ["/" * 60] * 2, index.shards, index.most_labels
    )
    assert requested_keys == [
        ["/h1.test", "/other.test", "/test"],
        ["h1.test/", "h1.test" + "/" * 51],
    ]


def test_normalizes_and_validates_rules(spark):
    rules = [
        ("A", None, "allow"),
        ("a", "", "block"),
        (None, "/", "block"),
        ("b", "c/", "block"),
    ]
    classified_df = classify_urls(
        make_pages(spark, ["s://a", "s://bc/", "s:///"]),
        build_index(rule_table(spark, rules)),
    )
    assert_rows(
        classified_df,
        "rule verdict",
        [("a", "block"), (None, "allow"), (None, "allow")],
    )
    with pytest.raises(ValueError, match="neither allow nor block"):
        build_index(rule_table(spark, [("a", "/", "deny")]))


def test_handles_empty_rules_and_pages(spark):
    index = build_index(rule_table(spark, []))
    assert_rows(
        classify_urls(make_pages(spark, ["s://a/"]), index),
        "rule verdict",
        [(None, "allow")],
    )
    assert classify_urls(make_pages(spark, []), index).isEmpty()


def test_url_verdicts_query_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, medium_dir), medium_dir, sql.URL_VERDICTS
    )
