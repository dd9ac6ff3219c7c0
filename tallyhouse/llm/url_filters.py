"""Apply allow and block rules to URLs, and propagate blocks to their aliases.

Blocked pages often reappear under other URLs, such as a short link that redirects to the page or a mirror that
declares it as canonical. These links make URLs equivalent, and the equivalence classes are the connected components of
the link graph. If a rule blocks any URL in a class, the whole class is blocked. Explicitly allowed URLs are removed
from the graph: they stay allowed and don't propagate blocks, so a blocked page can't get an allowed URL's aliases
blocked by claiming to be one of them.
"""

import re
import string
from collections.abc import Iterator, Sequence
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from tallyhouse.llm.texts import quoted, exclude_columns
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.workspace import Scratch

ALLOW, BLOCK = "allow", "block"
_ADDED_COLUMNS = ("host", "path", "rule", "verdict", "blocked_alias")

# Also match comments, scripts and styles so that any tags inside them are skipped.
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1|\Z)|<(?P<tag>link|meta|base)\s(?P<attributes>[^<>]*)>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?"""
)
_META_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for ``filter_urls`` from a small list of (verdict, host, path) tuples."""
    columns = zip(*rules) if rules else ((), (), ())
    names = ("verdict", "host", "path")
    return spark.createDataFrame(
        pa.table({n: pa.array(c, pa.string()) for n, c in zip(names, columns)})
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``; empty if absent."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next ``?`` or ``#``; empty if absent."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, default port, UTM parameters and fragment from a URL. Return null if it has no host."""
    query_params = split(regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), "&")
    query = array_join(
        F.filter(query_params, lambda p: (p != "") & ~p.startswith("utm_")), "&"
    )
    host = regexp_replace(extract_host(url), ":(80|443)$", "")
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    return when(host != "", concat(host, path, lit("?"), query))


def parse_alias_urls(url: str, html: str) -> list[str]:
    """Return a page's canonical link and meta refresh targets as absolute URLs, skipping any that can't be parsed."""
    base, targets = None, []
    for match in _MARKUP_PATTERN.finditer(html):
        if not match["tag"]:
            continue
        pairs = reversed(_ATTRIBUTE_PATTERN.findall(match["attributes"]))
        tag = match["tag"].lower()
        attributes = {name.lower(): unescape("".join(value)) for name, *value in pairs}
        if tag == "base":
            base = base or attributes.get("href")
        elif tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            targets.append(attributes.get("href", ""))
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            targets += (
                [refresh[1]]
                if (
                    refresh := _META_REFRESH_PATTERN.match(
                        attributes.get("content", "")
                    )
                )
                else []
            )
    resolved = (
        _resolve_url(url, base or "", target.strip())
        for target in targets
        if target.strip()
    )
    return [target for target in resolved if target]


def extract_alias_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return a (``url``, ``target``) row for each canonical link and meta refresh.

    Pages are prefiltered in the JVM, so only those containing "canonical" or "refresh" are sent to Python workers.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets = [
                parse_alias_urls(url.as_py(), html.as_py())
                for url, html in zip(*batch.columns)
            ]
            yield pa.record_batch(
                {
                    "url": batch["url"],
                    "targets": pa.array(targets, pa.list_(pa.string())),
                }
            )

    html_df = pages.select(quoted(url_col).alias("url"), quoted(html_col).alias("html"))
    candidates = html_df.filter(
        col("url").isNotNull() & col("html").rlike("(?i)canonical|refresh")
    )
    parsed = candidates.mapInArrow(parse_batches, "url string, targets array<string>")
    return parsed.select("url", explode("targets").alias("target"))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus each page's ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``.

    ``rules`` can be any size and has ``verdict``, ``host`` and ``path`` columns. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest match takes precedence, with ties going to allow.
    ``redirects`` optionally supplies the ``url`` and ``target`` of redirects seen by the crawler. Redirect chains may
    contain cycles and pages that weren't fetched. A URL with no matching rule is allowed unless one of its aliases is
    blocked, in which case ``blocked_alias`` is the lexicographically smallest blocked alias.

    A null URL, or one without ``://``, is allowed and has an empty host and path, no rule and no alias. Null HTML
    yields no links. Duplicate rows are preserved, and output columns replace ``keep`` columns of the same name. Empty
    input gives an empty result. Page HTML, however large, is scanned once and never shuffled.
    """
    keep_cols = exclude_columns(keep, _ADDED_COLUMNS)
    page_urls = pages.select(
        quoted(url_col).alias("url"),
        *(quoted(name).alias(f"kept_{i}") for i, name in enumerate(keep_cols)),
    )
    links = extract_alias_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    with Scratch(pages.sparkSession, "url-filters") as scratch:
        links, [n_links] = scratch.save_measured(links, count("*"))
        urls = (
            page_urls.select("url")
            .union(links.select(explode(array("url", "target"))))
            .distinct()
        )
        verdicts = scratch.save(
            _apply_rules(urls, rules).withColumn("key", normalize_url(col("url")))
        )
        allowed_keys = verdicts.filter(col("verdict") == ALLOW).select("key").distinct()
        edges = links.select(
            normalize_url(col("url")), normalize_url(col("target"))
        ).toDF("from", "to")
        for endpoint in edges.columns if n_links else ():
            edges = lookup_join(
                edges, allowed_keys.toDF(endpoint), [endpoint], "left_anti"
            )
        components = connected_components(edges, scratch).toDF("key", "component")
        url_classes = lookup_join(
            verdicts.filter(col("key").isNotNull()), components, ["key"], "left"
        )
        url_classes = scratch.keep(
            url_classes.select(
                "url", "rule", "verdict", coalesce("component", "key").alias("class")
            )
        )
    blocked_classes = (
        url_classes.filter(col("verdict") == BLOCK)
        .groupBy("class")
        .agg(F.min("url").alias("alias"))
    )
    verdicts_with_alias = lookup_join(url_classes, blocked_classes, ["class"], "left")
    blocked_alias = when(col("rule").isNull(), col("alias"))
    return lookup_join(page_urls, verdicts_with_alias, ["url"], "left").select(
        *(col(f"kept_{i}").alias(name) for i, name in enumerate(keep_cols)),
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
        "rule",
        coalesce("verdict", when(blocked_alias.isNotNull(), BLOCK), lit(ALLOW)).alias(
            "verdict"
        ),
        blocked_alias.alias("blocked_alias"),
    )


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``url`` with its best matching ``rule`` and ``verdict``, if any, by joining on its host suffixes."""
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        extract_host(concat(lit("://"), "host")).alias("suffix"),
        coalesce("path", lit("")).alias("start"),
        "verdict",
    )
    max_labels = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    parsed_urls = urls.select(
        "url",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    candidates = lookup_join(
        parsed_urls.withColumn("suffix", explode(suffixes)), rules, ["suffix"], "left"
    )
    rule = concat("suffix", "start")
    priority = struct(
        length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = candidates.groupBy("url").agg(
        F.max(when(col("path").startswith(col("start")), priority)).alias("winner")
    )
    return best_matches.select("url", "winner.rule", "winner.verdict")


def _resolve_url(url: str, base: str, target: str) -> str | None:
    try:
        return urljoin(urljoin(url, base), target)
    except ValueError:
        return None
