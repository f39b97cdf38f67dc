"""Allow or block pages based on their URL and its aliases.

Redirects and canonical links define a graph of URL aliases. Blocking one URL propagates to the
other URLs in its connected component.
"""

import html
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.components import connected_components
from shelfscope.llm.corpus import bind_once
from shelfscope.llm.scratch import scratch_space

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments and scripts are matched only to skip the tags inside them.
_HEAD_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
)
_CANONICAL_TAG_PATTERN = r"""(?is)^<link.*\srel\s*=\s*["']?canonical\b"""
_REFRESH_TAG_PATTERN = r"""(?is)^<meta.*\shttp-equiv\s*=\s*["']?refresh\b"""
_CANONICAL_TARGET_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^\s"'>]+)"""
_REFRESH_TARGET_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^\s"'>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a lowercase host, its subdomains and a ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule as results show it, such as ``example.net/en/``."""
        return self.host + self.path


def filter_urls(
    pages_df: DataFrame, rules: Sequence[UrlRule], links_df: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each page's ``url``.

    ``links_df`` holds alias pairs as ``url`` and ``target``, which need not appear in ``pages_df``.
    The longest matching rule applies, with ties going to allow. A page with no matching rule is
    blocked if a rule blocks one of its aliases and no rule allows another. Scheme, user info,
    default port and fragment are ignored when matching aliases.

    All rows are kept, including duplicates. A URL that is null or lacks ``://`` has an empty host
    and path, no rule and no aliases, and is allowed. Links to or from such URLs are ignored.
    Existing columns with the same name as an added column are replaced. Rules are inlined in the
    query plan, which scales to a few hundred rules.
    """
    with scratch_space(pages_df.sparkSession, "url-filter") as scratch:
        edges_df = links_df.select(
            _normalize_url(F.col("url")), _normalize_url(F.col("target"))
        )
        components_df = connected_components(edges_df, scratch)
        # "allow" sorts before "block", so it takes precedence within a component.
        verdicts_df = scratch.step(
            components_df.groupBy("component")
            .agg(F.min(_url_verdict(F.col("node"), rules)).alias("verdict"))
            .dropna()
        )
        inherited_df = scratch.result(
            components_df.join(verdicts_df, "component").select("node", "verdict")
        )

    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    matched_rule = _longest_matching_rule(host, path, rules)
    # The ``rule`` column holds the normalized URL (the join key) until it is overwritten below.
    normalized_verdict = _url_verdict(F.col("rule"), rules)
    added_cols = ["host", "path", "rule", "verdict"]
    base_df = pages_df.drop(*added_cols)
    return (
        base_df.withColumn("rule", _normalize_url(url))
        .join(inherited_df.toDF("rule", "verdict"), "rule", "left")
        .withColumns({"host": _extract_host(url), "path": _extract_url_part(url, 2)})
        .withColumn(
            "verdict",
            F.coalesce(
                matched_rule["verdict"], "verdict", normalized_verdict, F.lit(ALLOW)
            ),
        )
        .withColumn("rule", matched_rule["name"])
        .select(base_df["*"], *added_cols)
    )


def extract_url_aliases(pages_df: DataFrame) -> DataFrame:
    """Extract a ``url``, ``target`` pair for each canonical link and meta refresh in ``html``.

    Relative targets are resolved, and unresolvable ones become null. Null HTML produces no rows.
    """

    def extract_target(tag: Column) -> Column:
        canonical = F.regexp_extract(tag, _CANONICAL_TARGET_PATTERN, 1)
        refresh = F.regexp_extract(tag, _REFRESH_TARGET_PATTERN, 1)
        return F.when(tag.rlike(_CANONICAL_TAG_PATTERN), canonical).when(
            tag.rlike(_REFRESH_TAG_PATTERN), refresh
        )

    @F.arrow_udf("string")
    def resolve_udf(urls: pa.Array, targets: pa.Array) -> pa.Array:
        return pa.array(
            map(_resolve_url, urls.to_pylist(), targets.to_pylist()), pa.string()
        )

    tags = F.regexp_extract_all(
        F.col("html").cast("string"), F.lit(_HEAD_TAG_PATTERN), 1
    )
    targets = F.filter(F.transform(tags, extract_target), lambda target: target != "")
    links_df = pages_df.select(
        F.col("url").cast("string"), F.explode(targets).alias("target")
    )
    return links_df.select(
        "url", resolve_udf(*map(F.make_valid_utf8, links_df.columns)).alias("target")
    )


def _resolve_url(url: str | None, target: str) -> str | None:
    # HTML entities in attributes require a semicolon: "&copy=1" is a query parameter.
    target = html.unescape(target) if ";" in target else target
    try:
        return urljoin(url or "", target)
    except ValueError:
        return None


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _extract_host(url: Column) -> Column:
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to host, path and query so equivalent URLs match. Null if it has no host."""
    host = F.nullif(
        F.regexp_replace(_extract_host(url), r"^.*@|\.?(:80|:443)?\z", ""), F.lit("")
    )
    path = F.regexp_replace(_extract_url_part(url, 2), r"^\z", "/")
    return F.concat(host, path, _extract_url_part(url, 3))


def _url_verdict(normalized_url: Column, rules: Sequence[UrlRule]) -> Column:
    host, path = (
        F.regexp_extract(normalized_url, r"([^/:]*)[^/]*([^?]*)", group)
        for group in (1, 2)
    )
    url_parts = F.struct(host.alias("host"), path.alias("path"))
    return bind_once(
        url_parts,
        lambda url: _longest_matching_rule(url["host"], url["path"], rules)["verdict"],
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null if none matches."""
    candidates = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict, rule.name)
        )
    ]
    return F.coalesce(
        *candidates, F.lit(None).cast("struct<name: string, verdict: string>")
    )
