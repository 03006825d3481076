"""Extract components and features from real-world URLs.

``parse_url`` fails on spaces, invalid escapes, underscores and non-ASCII hosts, all of which are common
in a crawl. These expressions accept any text and never decode or normalise it.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hrefinery.functions.text import strip_whitespace

Rules = Literal["strict", "loose"]

_SCHEME = r"[A-Za-z0-9+.-]++"
_HOST = rf"\A(?:(?:{_SCHEME}:)?//)?+(?:[^/?#@]*+@)*+(\[[^\]/?#]*+\]|[^:/?#]*+)"
_PATH = rf"\A{_SCHEME}://[^/?#]*+([^?#]*/[^;/?#]*+)"
# Fast path: nearly all URLs match these cheaper patterns and skip the full ones.
_PLAIN_HOST = r"\Ahttps?://([a-z0-9.-]*[a-z])(?:[/?#]|\z)"
_PLAIN_PATH = r"\Ahttps?://[a-z0-9.-]*(/[a-z/0-9.A-Z_%-]*)(?:[?#]|\z)"
_AUTHORITY = r"//([^/?#]*+)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"

# Paths that count as a homepage. The loose rules strip leading and trailing slashes before comparing.
_STRICT_HOMEPAGE_PATHS = ("", "/", "/index.html", "/index.htm")
_LOOSE_HOMEPAGE_PATHS = ("", "index.html", "index.htm", "index.php")


def extract_raw_host(url: Column | str) -> Column:
    """Extract the text between userinfo and port. :func:`extract_host` gives the same result for it as for the URL."""
    return F.coalesce(
        _extract_or_null(url, _PLAIN_HOST), F.regexp_extract(url, _HOST, 1)
    )


def extract_host(url: Column | str) -> Column:
    """Extract the host without userinfo, port, surrounding whitespace or trailing dots, preserving case."""
    trimmed = F.rtrim(strip_whitespace(F.regexp_extract(url, _HOST, 1)), F.lit("."))
    return F.coalesce(_extract_or_null(url, _PLAIN_HOST), trimmed)


def is_absolute(href: Column) -> Column:
    """Check whether the href starts with ``http://`` or ``https://`` (case-sensitive)."""
    return href.startswith("https://") | href.startswith("http://")


def has_unpaired_bracket(url: Column) -> Column:
    """Check whether the URL's authority contains one of ``[`` and ``]`` without the other."""
    authority = F.regexp_extract(url, _AUTHORITY, 1)
    return (url.contains("[") | url.contains("]")) & (
        authority.contains("[") != authority.contains("]")
    )


def path(url: Column | str) -> Column:
    """Extract the path without the query, fragment or last segment's ``;parameters``, or ``''`` if there is none.

    Tabs and line breaks are removed first, matching browser behaviour.
    """
    cleaned = url
    for character in "\t\r\n":
        cleaned = F.replace(cleaned, F.lit(character))
    return F.coalesce(
        _extract_or_null(url, _PLAIN_PATH), F.regexp_extract(cleaned, _PATH, 1)
    )


def is_homepage(url_path: Column, rules: Rules = "strict") -> Column:
    """Check whether a path is a site's homepage. The loose rules also accept ``index.php`` and extra outer slashes."""
    if _is_strict(rules):
        return url_path.isin(*_STRICT_HOMEPAGE_PATHS)
    return F.btrim(url_path, F.lit("/")).isin(*_LOOSE_HOMEPAGE_PATHS)


def extract_subsection(url_path: Column, rules: Rules = "strict") -> Column:
    """Extract the first non-empty path segment. If there is none, return null (strict) or ``''`` (loose)."""
    segment = F.substring_index(F.ltrim(url_path, F.lit("/")), "/", 1)
    return F.nullif(segment, F.lit("")) if _is_strict(rules) else segment


def _extract_or_null(url: Column | str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(url, pattern, 1), F.lit(""))


def _is_strict(rules: Rules) -> bool:
    if rules not in ("strict", "loose"):
        raise ValueError(f"rules must be 'strict' or 'loose', not {rules!r}")
    return rules == "strict"
