import random
from fnmatch import fnmatchcase

import pytest

from coinshoal.llm import url_filter
from coinshoal.llm.plans import URL_RULES
from coinshoal.llm.url_filter import RULES_SCHEMA, apply_url_rules
from tests.comparing import assert_rows, physical_plan
from tests.llm.corpora import table

PAGE_SCHEMA = "page_id long, url string"
# Synthetic URLs with their expected host, path, matching rule and verdict.
CASES = [
    (
        "http://a.example.org/es/1?x=/en/",
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    (
        "HTTP://EXAMPLE.ORG/en/123#top",
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("http://exampleXorg/es/", "examplexorg", "/es/", None, "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("http://org.net/x.com/de/", "org.net", "/x.com/de/", None, "allow"),
    ("x?://É\n.com/de/\nb://c.org/", "É\n.com", "/de/\nb://c.org/", "com/de/", "block"),
    ("://com/fr/" + "a/" * 50_000, "com", "/fr/" + "a/" * 50_000, "com/fr/", "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_example_urls_with_null_ids_and_duplicate_rows(spark):
    expected = [
        (page_id or None, *expected_fields, url)
        for page_id, (url, *expected_fields) in enumerate(CASES)
    ]
    pages_df = table(spark, [(row[0], row[-1]) for row in expected] * 2, PAGE_SCHEMA)
    result = apply_url_rules(pages_df, table(spark, URL_RULES * 2, RULES_SCHEMA))
    assert_rows(result, expected)
    assert not any(
        node in physical_plan(result)
        for node in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_rule_index_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(url_filter, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)

    def random_host_and_path(*extra_parts: str) -> tuple[str, str]:
        parts = ["a", "b", "ab", "a-b", "(b+", *extra_parts]
        return ".".join(rng.choices(parts, k=rng.randint(1, 3))), "/" + "/".join(
            rng.choices(parts, k=rng.randint(0, 2))
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path("*", "a*", "*b"))
        for _ in range(150)
    ]
    rules += [
        ("block", None, "/ab"),
        ("allow", "", "/ab"),
        ("allow", "a-b", None),
        (None, "a", "/"),
    ]
    pages, expected = [], []
    for page_id in range(400):
        host, path = random_host_and_path()
        matching_rules = [
            (len(name), verdict, name)
            for verdict, host_pattern, path_pattern in rules
            if verdict
            and fnmatchcase(f".{host}", f"*.{host_pattern or '*'}")
            and fnmatchcase(path, f"{path_pattern or ''}*")
            for name in [(host_pattern or "") + (path_pattern or "")]
        ]
        _, verdict, name = max(matching_rules, default=(0, "block", None))
        pages.append((page_id, f"http://{host}{path}"))
        expected.append((page_id, name, verdict))
    result = apply_url_rules(
        table(spark, pages, PAGE_SCHEMA),
        table(spark, rules, RULES_SCHEMA),
        default="block",
    )
    assert_rows(result.select("page_id", "rule", "verdict"), expected)
    assert len({name for _, name, _ in expected}) > 20


def test_empty_tables(spark):
    assert (
        apply_url_rules(
            table(spark, [], PAGE_SCHEMA), table(spark, URL_RULES, RULES_SCHEMA)
        ).collect()
        == []
    )
    result = apply_url_rules(
        table(spark, [(1, "a://b/c")], PAGE_SCHEMA), table(spark, [], RULES_SCHEMA)
    )
    assert_rows(result, [(1, "b", "/c", None, "allow", "a://b/c")])


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(
            table(spark, [], PAGE_SCHEMA),
            table(spark, [("deny", "org", "/")], RULES_SCHEMA),
        )
