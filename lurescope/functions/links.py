"""Expressions for matching links in text and extracting the platform domain from a post's URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lurescope.functions.characters import ALPHANUMERIC

# A bare hostname counts as a link if it ends in one of these TLDs.
TOP_LEVEL_DOMAINS = (
    "com|net|org|io|ai|co|edu|gov|me|ly|ee|xyz|site|online|top|link|app|dev|finance|biz|info|shop|live|click|"
    "ru|uk|tr|de|fr|es|it|br|in|jp|cn|kr|au|ca"
)

_HOST_CHAR_CLASS = f"[{ALPHANUMERIC}.-]"

# The scheme, "www." and host match separately, so a full URL counts for more than a bare host.
# Host matching is anchored to the start of a run of host characters or the end of the previous match.
# This gives the same matches as an unanchored search, but runs in linear time on very long words.
_LINK_PATTERN = rf"(?i:https?://|www\.)|(?:\G|(?<!{_HOST_CHAR_CLASS}))(?=[{ALPHANUMERIC}-]*+\.){_HOST_CHAR_CLASS}+\.(?i:{TOP_LEVEL_DOMAINS})"


def link_count(text: Column | str) -> Column:
    """Count link components (scheme, "www." and host) in raw text."""
    return F.when(
        _may_contain_link(text), F.regexp_count(text, F.lit(_LINK_PATTERN))
    ).otherwise(0)


def remove_links(text: Column | str) -> Column:
    """Replace each link component with a space."""
    return F.coalesce(
        F.when(_may_contain_link(text), F.regexp_replace(text, _LINK_PATTERN, " ")),
        text,
    )


def without_tags(text: Column) -> Column:
    """Replace each hashtag and mention in ASCII text with a space."""
    return F.when(
        text.contains("#") | text.contains("@"), F.regexp_replace(text, r"[@#]\w+", " ")
    ).otherwise(text)


def tag_count(text: Column | str, prefix: str) -> Column:
    """Count occurrences of ``prefix`` (``#`` or ``@``) directly followed by a letter, number or underscore."""
    match_count = F.regexp_count(text, F.lit(rf"{prefix}[\p{{L}}\p{{N}}_]"))
    return F.when(F.contains(text, F.lit(prefix)), match_count).otherwise(0)


def platform_domain(trimmed_url: Column | str) -> Column:
    """Extract the host from a URL or bare domain, including any port and username, or ``unknown`` if missing.

    Spark's ``parse_url`` is unsuitable here: it requires a scheme and cannot parse malformed hosts.
    """
    authority = F.regexp_extract(
        F.lower(trimmed_url), r"^(?:[a-z][a-z0-9+.-]*://)?([^/?#]*)", 1
    )
    host = F.btrim(F.replace(authority, F.lit("www.")), F.lit("."))
    return F.coalesce(F.nullif(host, F.lit("")), F.lit("unknown"))


def _may_contain_link(text: Column | str) -> Column:
    """Prefilter for links, ruling out most texts at a tenth of the cost of the full pattern."""
    return F.contains(text, F.lit("://")) | F.rlike(
        text, F.lit(r"\.(?:\p{Alpha}|(?<=[wW]{3}\.))")
    )
