"""Applies allow/block rules to URLs and propagates blocks to the aliases of blocked addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from climasift.frames import (
    aggregate,
    aggregate_row,
    select,
    with_columns,
    with_columns_once,
)
from climasift.functions.sql import array, literal
from climasift.llm import urls
from climasift.llm.components import connected_components
from climasift.llm.tables import materialize, materialize_lookup

RULE_SCHEMA = "verdict string, host string, path string"

# HTML comments and raw text elements, whose contents are not parsed as tags.
_IGNORED_MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style|textarea)\b.*?(?:</\1|\z)"
_CANONICAL_LINK = r"""(?i)<link(?=[^>]*\srel\s*=\s*["']?canonical\b)[^>]*\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_META_REFRESH = r"""(?i)<meta(?=[^>]*\shttp-equiv\s*=\s*["']?refresh\b)[^>]*?[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    customary_redirects: bool = True,
) -> DataFrame:
    """Label each page as allowed or blocked based on its URL and that URL's aliases.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``url`` and
    ``alias_group``.

    A rule (see ``RULE_SCHEMA``) matches by path prefix on its host and all subdomains. The longest match wins,
    and ``allow`` wins ties. A URL with no matching rule is blocked if at least one alias is explicitly blocked
    and none is explicitly allowed; otherwise it is allowed.

    Aliases are addresses in the same connected component of the undirected link graph, which includes uncrawled
    addresses. Edges come from canonical links, meta refresh tags and the two URL columns of ``redirects``. With
    ``customary_redirects``, each address is also linked to its :func:`urls.canonicalize_address` form.
    ``alias_group`` is the lexicographically smallest address in the component.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed. Null HTML
    yields no links, and HTML is scanned in full regardless of length. Duplicate rows are preserved, empty input
    returns no rows, and extra columns are ignored.
    """
    page_urls = materialize(_with_alias_targets(pages), "addresses")
    edges = page_urls.selectExpr("address AS one", "explode(targets) AS other")
    if redirects is not None:
        edges = edges.union(
            redirects.toDF("one", "other").selectExpr(
                urls.address("one"), urls.address("other")
            )
        )
    if customary_redirects:
        all_addresses = page_urls.select("address").union(
            edges.selectExpr("explode(array(one, other))")
        )
        edges = edges.union(
            all_addresses.selectExpr("address", urls.canonicalize_address("address"))
        )

    aliases = connected_components(edges)
    agg_exprs = {"size": "count(*)", "verdict": "min(verdict)"}
    groups = aggregate(
        match_rules(aliases.withColumnRenamed("node", "url"), rules),
        ["component"],
        agg_exprs,
    )
    blocked_groups = materialize_lookup(
        groups.where("verdict = 'block'"), "component", "size"
    )
    aliases = materialize(
        blocked_groups.join(aliases, {"inherited": "verdict"}, "left"), "aliases"
    )

    page_verdicts = match_rules(page_urls.drop("targets"), rules)
    return page_verdicts.join(
        aliases.withColumnRenamed("node", "address"), "address", "left"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(verdict, inherited, 'allow') AS verdict",
        "url",
        "coalesce(component, address) AS alias_group",
    )


def match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, plus the best-matching ``rule`` and its ``verdict``, if any.

    Host suffixes are the join key, so the cost per URL stays the same even with millions of rules.
    """
    parsed_df = with_columns(df, {"host": urls.host("url"), "path": urls.path("url")})
    max_labels = aggregate_row(
        rules, {"labels": "coalesce(max(size(split(host, '[.]'))), 1)"}
    ).labels
    suffixes = array(
        f"substring_index(host, '.', {-num_labels})"
        for num_labels in range(1, max_labels + 1)
    )
    matches = (
        parsed_df.selectExpr(
            "host", "path", f"explode(array_distinct({suffixes})) AS domain"
        )
        .join(
            rules.selectExpr(
                "verdict", "lower(host) AS domain", "coalesce(path, '') AS prefix"
            ),
            "domain",
        )
        .where("startswith(path, prefix)")
    )
    # "allow" sorts before "block", so it wins ties.
    best = "min(struct(-length(domain || prefix) AS shortness, verdict, domain || prefix AS rule))"
    verdicts = aggregate(matches, ["host", "path"], {"best": best}).select(
        "host", "path", "best.rule", "best.verdict"
    )
    # With both sides materialized, adaptive query execution can split partitions skewed by a hot URL.
    return parsed_df.join(materialize(verdicts, "rules"), ["host", "path"], "left")


def _with_alias_targets(pages: DataFrame) -> DataFrame:
    """Return each page's ID, URL and normalized address, plus its canonical link and meta refresh targets."""
    markup = f"if(html RLIKE '(?i)canonical|refresh', regexp_replace(html, {literal(_IGNORED_MARKUP)}, ''), '')"
    df = with_columns_once(
        select(pages, ["page_id"], {"url": "string(url)", "html": "html"}),
        {"markup": markup},
    )
    references = ", ".join(
        f"regexp_extract(markup, {literal(regex)})"
        for regex in (_CANONICAL_LINK, _META_REFRESH)
    )
    decoded = f"transform(array_remove(array({references}), ''), reference -> replace(reference, '&amp;', '&'))"
    resolved = (
        f"transform({decoded}, reference -> {urls.resolve_url('reference', 'url')})"
    )
    targets = f"transform({resolved}, target -> {urls.address('target')})"
    return select(
        df, ["page_id", "url"], {"address": urls.address("url"), "targets": targets}
    )
