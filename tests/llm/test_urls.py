"""Test URL filtering against hand-computed verdicts. All URLs are synthetic."""

import pytest
from pyspark.sql.types import StructType

from starsift.llm.queries import SITE_RULES
from starsift.llm.urls import SiteRule, judge_urls
from tests.support import assert_rows, collect_rows

PAGES_SCHEMA = (
    StructType()
    .add("page_id", "long")
    .add("url", "string")
    .add("host", "string")
    .add("hits", "string")
)


@pytest.fixture
def judge(frame):
    def collect_verdicts(urls, columns, *rules, **options):
        pages_df = frame(
            PAGES_SCHEMA, [(i, url, "clash", "clash") for i, url in enumerate(urls)]
        )
        return collect_rows(
            judge_urls(pages_df, *rules, **options).orderBy("page_id"), *columns
        )

    return collect_verdicts


def test_longest_matching_site_rule_takes_precedence(judge):
    cases = {
        "https://WWW.Example.com/en/casino?x#y": (
            "www.example.com",
            "/en/casino",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "ftp://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
        "http://É.net:80/es/\nx": ("É.net:80", "/es/\nx", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judge(cases, ("host", "path", "rule", "verdict"), SITE_RULES) == list(
        cases.values()
    )


def test_blocks_on_one_strict_term_or_multiple_soft_terms(judge):
    cases = {
        "http://CASINO777.example/": (["casino"], [], "block"),
        "http://a.example/?q=%70orn": (["porn"], [], "block"),
        "http://essex.example/specialist/alphabet": ([], [], "allow"),
        "http://adult.example/adult/adult-education": ([], ["adult"], "allow"),
        "http://free.example/cheap": ([], ["cheap", "free"], "allow"),
        "http://cheap-pills.example/": ([], ["cheap", "pills"], "block"),
        "http://a.example/" + "x/" * 200_000 + "warez": (["warez"], [], "block"),
    }
    assert judge(cases, ("strict_terms", "soft_terms", "verdict")) == list(
        cases.values()
    )


def test_tied_rules_block_and_vocabulary_can_be_empty(judge):
    rules = [SiteRule("allow", "a.example"), SiteRule("block", "A.example")]
    actual = judge(
        ["http://a.example/", "http://casino.example/"],
        ["verdict"],
        rules,
        strict=(),
        soft={},
    )
    assert actual == [("block",), ("allow",)]


def test_handles_large_blocklist_and_host_with_many_labels(judge):
    rules = [SiteRule("block", f"site{i}.example") for i in range(0, 200_000, 2)]
    urls = [
        "http://site4.example/",
        "http://site5.example/",
        f"http://{'a.' * 100_000}site199998.example/",
    ]
    assert judge(urls, ["rule"], rules) == [
        ("site4.example/",),
        (None,),
        ("site199998.example/",),
    ]


def test_handles_null_ids_duplicate_ids_and_empty_input(frame, judge):
    pages_df = frame(
        PAGES_SCHEMA, [(None, "x://xxx/", None, None), *[(1, None, None, None)] * 2]
    )
    assert_rows(
        collect_rows(judge_urls(pages_df), "page_id", "verdict"),
        [(None, "block"), (1, "allow"), (1, "allow")],
    )
    assert judge([], ["verdict"]) == []
