"""URL parsing and normalization, and extraction of canonical and redirect URLs from HTML."""

from __future__ import annotations

import html
import re
from urllib.parse import urljoin

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Tracking parameters identify the traffic source and never affect page content.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"

# Match comments and scripts too, so that tags inside them are skipped.
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<script\b.*?(?:</script|\Z)|<(link|meta)\s([^<>]*)>",
    re.I | re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
)
_REFRESH_PATTERN = re.compile(
    r"""\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.I
)


def extract_host(url: Column) -> Column:
    """Return the host with ASCII letters lowercased, or '' if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Return the path between the host and the next ``?`` or ``#``, or '' if there is no host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, 2)


def normalize_url(url: Column) -> Column:
    """Return the normalized form of a URL, or null if it has no host.

    The scheme, default port, fragment and tracking parameters are dropped.
    """
    query_params = F.filter(
        F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    normalized = F.concat(
        F.regexp_replace(extract_host(url), r"\.?(:80|:443)?$", ""),
        F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/")),
        F.when(F.size(query_params) > 0, F.lit("?")).otherwise(""),
        F.array_join(query_params, "&"),
    )
    return F.when(extract_host(url) != "", normalized)


def extract_aliases(url: str, markup: str) -> list[str]:
    """Return the absolute URLs of a page's canonical links and meta refresh redirects."""
    targets = []
    for tag, attr_text in _MARKUP_PATTERN.findall(markup):
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attr_text)
        }
        if (
            tag.lower() == "link"
            and "canonical" in attrs.get("rel", "").lower().split()
        ):
            targets.append(html.unescape(attrs.get("href", "")))
        elif tag.lower() == "meta" and attrs.get("http-equiv", "").lower() == "refresh":
            refresh = _REFRESH_PATTERN.match(html.unescape(attrs.get("content", "")))
            targets += [refresh[1]] if refresh else []
    return [alias for target in targets if (alias := _resolve_url(url, target.strip()))]


def _resolve_url(base: str, target: str) -> str | None:
    try:
        return urljoin(base, target)
    except ValueError:
        return None
