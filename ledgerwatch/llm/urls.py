"""URLs as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Query parameters that don't change what a page shows.
TRACKING = "^(utm_[a-z]+|ref|fbclid|gclid|sessionid|phpsessid)(=|$)"
_AUTHORITY = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)"


def host_of(url: Column) -> Column:
    """Lower-case host without user, port, and leading ``www.``; null if the URL has none."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _AUTHORITY, 1)), r"(:\d*|\.)$", "")
    host = F.regexp_replace(host, r"^www\d*\.", "")
    return F.when(host != "", host)


def canonical_url(url: Column) -> Column:
    """Host, path and sorted query: one form for the ways to write a page's address.

    Scheme, user, port, fragment, tracking parameters and a slash at the end are
    left out. Null if the URL has no host.
    """
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    path = F.regexp_replace(F.regexp_replace(F.regexp_replace(plain, _AUTHORITY, ""), r"\?.*$", ""), "/+$", "")
    parts = F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~F.lower(p).rlike(TRACKING))
    query = F.array_join(F.array_sort(parts), "&")
    return F.concat(host_of(url), path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))
