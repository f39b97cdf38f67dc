"""Tests for URL filter rules and their propagation across aliases. All URLs are fictitious."""

import pytest

from shelfscope.llm.jobs import URL_RULES, url_verdicts
from shelfscope.llm.url_filter import UrlRule, extract_url_aliases, filter_urls
from shelfscope.sources.small import create_local_dataframe
from tests.llm.made_up import read_rows, with_dummy_columns


def get_verdicts_by_url(spark, urls, aliases=(), rules=URL_RULES):
    pages_df = create_local_dataframe(spark, [[url] for url in urls], "url string")
    pages_df = with_dummy_columns(pages_df, "node", "rule", "verdict", "host")
    result_df = filter_urls(
        pages_df,
        rules,
        create_local_dataframe(spark, aliases, "url string, target string"),
    )
    assert result_df.columns == ["url", "node", "host", "path", "rule", "verdict"]
    rows = result_df.collect()
    assert len(rows) == len(urls)
    return {row.url: (row.host, row.path, row.rule, row.verdict) for row in rows}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "http://A.Example.NET/en/X?q=/a#b": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://É.org/fr/a\nb": ("É.org", "/fr/a\nb", "org/fr/", "allow"),
        "x://example.com#/de/": ("example.com", "", None, "allow"),
        "a?u=b://example.com/de/c://d": (
            "example.com",
            "/de/c://d",
            "example.com/de/",
            "block",
        ),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        # No rule matches these as written, but they normalize to blocked URLs.
        "http://a.net": ("a.net", "", None, "block"),
        "http://u@example.com.:80/de/": ("u@example.com.:80", "/de/", None, "block"),
    }
    assert get_verdicts_by_url(spark, [*expected, *expected]) == expected


def test_blocks_propagate_across_aliases_unless_one_is_explicitly_allowed(spark):
    aliases = [(f"http://hop.io/{n}", f"https://HOP.io/{n + 1}#top") for n in range(40)]
    aliases += [
        ("http://hop.io/40", "http://never-crawled.net/"),
        ("http://mixed.io/", "http://spam.net/copy"),
        ("http://spam.net/copy", "http://a.org/fr/"),
        ("http://free.io/a", "http://free.io/b"),
        ("http://free.io/a", None),
        (None, "http://spam.net/"),
        ("nowhere", "http://spam.net/"),
    ]
    expected = {
        "http://hop.io/0": "block",
        "http://hop.io/0?page=2": "allow",
        "http://mixed.io/": "allow",
        "http://spam.net/copy": "block",
        "http://a.org/fr/": "allow",
        "http://free.io/a": "allow",
        "nowhere": "allow",
        None: "allow",
    }
    assert {
        url: row[3]
        for url, row in get_verdicts_by_url(spark, list(expected), aliases).items()
    } == expected


def test_handles_tied_empty_and_invalid_rules(spark):
    url = "http://a.io/" + "x" * 100_000
    tied_rules = [UrlRule("block", "a.io"), UrlRule("allow", "a.io")]
    assert get_verdicts_by_url(spark, [url], rules=tied_rules)[url][2:] == (
        "a.io/",
        "allow",
    )
    assert get_verdicts_by_url(spark, [], rules=[]) == {}
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("ignore", "a.io")


def test_extracts_canonical_links_and_meta_refresh_targets(spark):
    expected_targets = {
        '<link rel="canonical" href="../c?a=1&amp;b=2">': ["http://s.io/c?a=1&b=2"],
        "<LINK HREF=//t.io/x REL=canonical>": ["http://t.io/x"],
        """<meta content="0; URL='/moved'" http-equiv=refresh>""": [
            "http://s.io/moved"
        ],
        '<link rel="canonical" href="http://[broken">': [None],
        '<!-- <link rel="canonical" href="/old"> --><link rel="icon" href="/i">': [],
        """<script>"<link rel=canonical href=/js>"</script>""" + "<p>" * 100_000: [],
        None: [],
    }
    rows = [(f"http://s.io/a/{i}", html) for i, html in enumerate(expected_targets)]
    aliases = extract_url_aliases(
        create_local_dataframe(spark, rows, "url string, html string")
    ).collect()
    assert {
        html: [target for source, target in aliases if source == url]
        for url, html in rows
    } == expected_targets


def test_every_sample_page_gets_expected_verdict(spark, sample_dir):
    verdicts_by_page_id = {
        row.page_id: row for row in url_verdicts(spark, sample_dir).collect()
    }
    for page in read_rows(sample_dir, "pages"):
        url = page["url"].lower()
        is_blocked = (
            ".net/" in url and ".net/en/" not in url or ".example.com/de/" in url
        )
        assert (
            verdicts_by_page_id.pop(page["page_id"]).verdict == "block"
        ) == is_blocked
    assert not verdicts_by_page_id
