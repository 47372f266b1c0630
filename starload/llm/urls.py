"""URL allow/block rules that propagate to a page's aliases, using only DataFrame functions.

A blocklist names one URL, but the same content is reachable through others that redirect to it or
declare it as canonical, over any number of hops. These links are treated as undirected edges, and
rule decisions are propagated within each connected component.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnull,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from starload.llm.documents import ascii_lower
from starload.operators.components import connected_components
from starload.operators.frames import with_columns_computed_once
from starload.operators.lookup import lookup_join
from starload.operators.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query of a URL.
URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
HTML_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
CANONICAL_LINK = r"""(?i)<link\s(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
META_REFRESH = r"""(?i)<meta\s(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh)[^<>]*?\burl\s*=\s*["']?([^"'\s>]+)"""
# Mimic common server redirects by stripping, in order: www/mobile prefixes, default ports,
# tracking parameters, leftover query separators, and index pages or trailing slashes.
URL_NORMALIZATION_RULES = (
    (r"^(http://)(?:www|m)\.(?=[^/?]*\.)", "$1"),
    (r"^(http://[^/?]*):(?:80|443)(?=[/?]|\z)", "$1"),
    (r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*&?", ""),
    (r"[?&]\z", ""),
    (r"^(http://[^?]*)/(?:index\.html?)?(?=\?|\z)", "$1"),
)


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each row of ``pages`` (page_id, url, html) by ``rules`` (action, host, path).

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match applies, and allow wins ties. An unmatched page inherits from its aliases: it is
    allowed if any of them is explicitly allowed, else blocked if any is blocked, else allowed.

    Aliases come from canonical links and meta refresh tags in the HTML, from a crawl's
    ``redirects`` (url, target), and from URL normalization. Scheme and fragment are ignored. An
    alias does not have to appear in ``pages``.

    Returns page_id, host, path, the directly matched ``rule``, the ``verdict``, the inherited
    ``alias_rule`` if there is no direct match, and the smallest alias address as ``alias_group``.

    A URL that is null or has no host matches no rule, has no aliases and is allowed. Duplicate
    pages are preserved. Rules without a host or a known action are ignored; a rule without a path
    matches every path.
    """
    parsed_pages = materialize(_extract_page_addresses(pages))
    links = parsed_pages.select("address", explode("targets").alias("target"))
    if redirects is not None:
        target = _to_address(_resolve_link(col("target"), col("url")))
        links = links.union(redirects.select(_to_address(col("url")), target))
    links = links.dropna()

    raw_addresses = (
        parsed_pages.select("address").union(_edge_endpoints(links)).dropna().distinct()
    )
    edges = materialize(
        links.union(raw_addresses.select("address", _normalize_address(col("address"))))
    )
    addresses = materialize(_edge_endpoints(edges).distinct())
    decisions = _propagate_rules_to_aliases(
        addresses, _match_longest_rules(addresses, rules), edges
    )

    is_allowed = coalesce("allows", "alias_allows", lit(True))
    return lookup_join(parsed_pages.drop("targets"), decisions, ["address"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        when(is_allowed, ALLOW).otherwise(BLOCK).alias("verdict"),
        when(isnull("rule"), col("alias_rule")).alias("alias_rule"),
        "alias_group",
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, between the host and ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, URL_PARTS, group_index), lit(""))


def _to_address(url: Column) -> Column:
    """Convert a URL to a graph node ID by setting the scheme to http and dropping the fragment."""
    host = nullif(url_host(url), lit(""))
    return concat(lit("http://"), host, url_path(url), _extract_url_part(url, 3))


def _normalize_address(address: Column) -> Column:
    for pattern, replacement in URL_NORMALIZATION_RULES:
        address = regexp_replace(address, pattern, replacement)
    return address


def _resolve_link(link: Column, base_url: Column) -> Column:
    """Resolve a link against ``base_url`` to get an absolute URL."""
    base_dir = regexp_extract(url_path(base_url), r"(?s)^(.*)/", 1)
    path = (
        when(link.startswith("/"), link)
        .when(link.rlike(r"^(?:[?#]|\z)"), concat(url_path(base_url), link))
        .otherwise(_remove_dot_segments(concat(base_dir, lit("/"), link)))
    )
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit("http:"), link))
        .otherwise(concat(lit("http://"), _extract_url_part(base_url, 1), path))
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_extract(acc, r"(?s)^(.*)/", 1))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    return aggregate(split(substr(path, lit(2)), "/"), lit(""), apply_segment)


def _extract_page_addresses(pages: DataFrame) -> DataFrame:
    """Extract each page's URL parts and alias targets together, so the HTML is read only once."""
    url = col("url")
    patterns = (CANONICAL_LINK, META_REFRESH)
    links = array_remove(
        array(*(regexp_extract("html", pattern, 1) for pattern in patterns)), ""
    )

    def to_absolute_url(link: Column) -> Column:
        return _resolve_link(replace(link, lit("&amp;"), lit("&")), url)

    without_comments = {"html": regexp_replace("html", HTML_COMMENT, "")}
    return with_columns_computed_once(
        pages.select("page_id", "url", "html"), without_comments
    ).select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        _to_address(url).alias("address"),
        transform(transform(links, to_absolute_url), _to_address).alias("targets"),
    )


def _edge_endpoints(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array(*edges.columns)).alias("address"))


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``allows`` flag for each matched address.

    Candidates combine each domain suffix of an address with each path prefix length in that
    domain's rules. Both joins are many-to-one, regardless of how many rules and pages a host has.
    """
    valid_rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != ""))
    deduped_rules = valid_rules.groupBy(
        ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
    ).agg(bool_or(col("action") == ALLOW).alias("allows"))
    rules, metrics = materialize_with_metrics(
        deduped_rules, labels=F.max(size(split("domain", r"\.")))
    )
    prefix_lengths = rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )

    address = col("address")
    url_parts = with_columns_computed_once(
        addresses, {"host": _extract_url_part(address, 1), "path": url_path(address)}
    )
    domains = [
        substring_index("host", ".", -depth - 1)
        for depth in range(metrics["labels"] or 1)
    ]
    by_domain = url_parts.withColumn("domain", explode(array_distinct(array(*domains))))
    candidates = (
        lookup_join(by_domain, materialize(prefix_lengths), ["domain"], "inner")
        .withColumn("length", explode("lengths"))
        .select("address", "domain", left("path", "length").alias("prefix"))
    )
    rule = concat("domain", "prefix").alias("rule")
    return (
        lookup_join(candidates, rules, ["domain", "prefix"], "inner")
        .groupBy("address")
        .agg(F.max(struct(length(rule), "allows", rule)).alias("best"))
        .select("address", "best.rule", "best.allows")
    )


def _propagate_rules_to_aliases(
    addresses: DataFrame, matched_rules: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each address with its own rule and its component's highest-precedence rule."""
    components = connected_components(edges).withColumnRenamed("node", "address")
    members = materialize(
        addresses.join(matched_rules, "address", "left")
        .join(components, "address", "left")
        .withColumn("component", coalesce("component", "address"))
    )
    component_rule = F.max(struct("allows", "rule"))
    alias_groups = members.groupBy("component").agg(
        component_rule["allows"].alias("alias_allows"),
        component_rule["rule"].alias("alias_rule"),
        F.min("address").alias("alias_group"),
    )
    return materialize(
        lookup_join(members, materialize(alias_groups), ["component"]).drop("component")
    )
