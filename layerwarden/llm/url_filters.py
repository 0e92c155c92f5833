"""Filter pages by URL allow and block rules, including aliases that would bypass those rules.

Redirects and canonical links group URLs into connected components that serve the same page. A URL
that matches a rule takes that rule's verdict. Any other URL is blocked if its component contains a
blocked URL and no explicitly allowed one.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwarden.functions.columns import col
from layerwarden.llm.components import connected_components
from layerwarden.llm.frames import join_lookup
from layerwarden.llm.urls import (
    normalize_url,
    extract_aliases,
    extract_host,
    extract_path,
)
from layerwarden.session import materialize

ALLOW, BLOCK = "allow", "block"

# Maximum number of labels in a domain name, and therefore in a rule's host.
_MAX_LABELS = 127


def build_rule_table(
    spark: SparkSession, allow: Iterable[str], block: Iterable[str]
) -> DataFrame:
    """Build the rules DataFrame for ``filter_urls`` from strings like ``example.com/de/``."""
    rows = [
        {"verdict": verdict, "host": host, "path": slash + path}
        for verdict, rules in ((ALLOW, allow), (BLOCK, block))
        for host, slash, path in (rule.partition("/") for rule in rules)
    ]
    schema = pa.schema(dict.fromkeys(["verdict", "host", "path"], pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def extract_alias_links(
    pages: DataFrame, *, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return a ``url`` and ``alias`` row for each canonical link and meta refresh redirect.

    Relative targets are resolved. Null URLs, null HTML and malformed targets produce no rows.
    """

    @F.arrow_udf("array<string>")
    def extract_aliases_udf(urls: pa.Array, html_docs: pa.Array) -> pa.Array:
        aliases = [
            extract_aliases(url.as_py(), html.as_py())
            for url, html in zip(urls, html_docs)
        ]
        return pa.array(aliases, pa.list_(pa.string()))

    url, html = (col(name).cast("string") for name in (url_column, html_column))
    aliases = extract_aliases_udf.asNondeterministic()(
        F.make_valid_utf8(url), F.make_valid_utf8(html)
    )
    return (
        pages.filter(url.isNotNull() & html.rlike("(?i)canonical|refresh"))
        .select(url.alias("url"), aliases.alias("aliases"))
        .select("url", F.explode("aliases").alias("alias"))
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``verdict`` for each rule matching a value in the ``url`` column.

    Each path is truncated to every prefix length used by its domain's rules, and the prefixes are
    used as join keys. A URL therefore needs at most one lookup per character and domain, regardless
    of how many rules its site has.
    """
    host = extract_host(F.concat(F.lit("://"), "host"))
    path = F.coalesce("path", F.lit(""))
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (host != "")).select(
        host.alias("domain"), path.alias("prefix"), "verdict"
    )
    prefix_lengths = rules.groupBy(F.col("domain").alias("key")).agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    dot_count = F.least(F.regexp_count("host", F.lit(r"\.")), F.lit(_MAX_LABELS))
    domain_suffixes = F.transform(
        F.sequence(F.lit(1), dot_count + 1),
        lambda n_labels: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -n_labels
        ),
    )
    url = F.col("url")
    parsed_urls = urls.select(
        url, extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    parsed_urls = parsed_urls.withColumn("domain", F.explode(domain_suffixes))
    return (
        join_lookup(
            parsed_urls,
            F.col("domain"),
            prefix_lengths,
            lambda match: {"lengths": match["lengths"]},
        )
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("length") <= F.length("path"))
        .select(url, "domain", F.left("path", "length").alias("prefix"))
        .join(rules.distinct(), ["domain", "prefix"])
        .select(url, F.concat("domain", "prefix").alias("rule"), "verdict")
    )


def _select_winning_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each matched URL (``key``)."""
    return (
        match_rules(urls, rules)
        .groupBy(F.col("url").alias("key"))
        .agg(F.min(F.struct(-F.length("rule"), "verdict", "rule")).alias("winner"))
        .select("key", "winner.rule", "winner.verdict")
    )


def _resolve_url_verdicts(
    urls: DataFrame, rules: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``rule``, ``verdict`` and ``blocked_by`` for each URL (``key``) that has a verdict."""
    url = F.col("url")
    urls = materialize(
        urls.union(links.select("url")).union(links.select("alias")).distinct()
    )
    components = connected_components(
        links.select(
            normalize_url(url).alias("url"),
            normalize_url(F.col("alias")).alias("alias"),
        )
    )
    members = join_lookup(
        urls.withColumn("address", normalize_url(url)),
        F.col("address"),
        components.toDF("key", "root"),
        lambda match: {"root": F.coalesce(match["root"], "address")},
    )
    members = materialize(
        join_lookup(
            members.filter(F.col("root").isNotNull()).drop("address"),
            url,
            _select_winning_rules(urls, rules),
            lambda match: {"rule": match["rule"], "verdict": match["verdict"]},
        )
    )
    blocked_components = (
        members.filter(F.col("verdict").isNotNull())
        .groupBy(F.col("root").alias("key"))
        .agg(
            F.min(url).alias("url"),
            F.bool_or(F.col("verdict") == ALLOW).alias("allowed"),
        )
        .filter("NOT allowed")
    )

    def propagate_block_verdict(blocked_component: Column) -> dict[str, Column]:
        return {
            "blocked_by": F.when(F.col("verdict").isNull(), blocked_component["url"]),
            "verdict": F.coalesce(
                "verdict", F.when(blocked_component.isNotNull(), BLOCK)
            ),
        }

    resolved = join_lookup(
        members, F.col("root"), blocked_components, propagate_block_verdict
    )
    return (
        resolved.filter(F.col("verdict").isNotNull())
        .withColumnRenamed("url", "key")
        .drop("root")
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame, *, url_column: str = "url"
) -> DataFrame:
    """Add each page's ``host``, ``path``, ``rule``, ``verdict`` and, for an alias, ``blocked_by``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``, and may be of any size. A rule
    matches URLs on its host or any subdomain whose path starts with the rule's path. The longest
    rule takes precedence, and allow wins ties. ``links`` has two columns of equivalent URLs, such
    as the output of ``extract_alias_links`` or a crawler's redirects; chains and cycles may include
    URLs that are not in ``pages``.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases and is allowed.
    Rules with no host or an unknown verdict are ignored, and a null path matches all paths.
    Duplicate rows get the same result. Other columns pass through unless an output column has the
    same name. Empty inputs are supported; with no rules, every page is allowed.
    """
    url = col(url_column).cast("string")
    links = links.toDF("url", "alias")
    return join_lookup(
        pages,
        url,
        _resolve_url_verdicts(pages.select(url.alias("url")), rules, links),
        lambda match: {
            "host": extract_host(url),
            "path": extract_path(url),
            "rule": match["rule"],
            "verdict": F.coalesce(match["verdict"], F.lit(ALLOW)),
            "blocked_by": match["blocked_by"],
        },
    )
