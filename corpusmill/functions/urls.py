"""URL and path helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional scheme (letters, digits, '+', '-', '.' then ':'), then '//' and the
# network location up to the first '/', '?' or '#'.
_NETLOC = r"^(?:[A-Za-z0-9+.\-]+:)?//([^/?#]*)"


def url_domain(url: Column) -> Column:
    """The URL's network location as written: user info, port and case are
    kept; '' when the URL has none (no '//' after an optional scheme)."""
    return F.regexp_extract(url, _NETLOC, 1)


def parent_directory_name(path: Column) -> Column:
    """The path segment before the last '/'."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*\z", 1)


def path_keywords(path: Column) -> Column:
    """Search keywords from the parent directory name, split at every single
    space (a double space gives an empty item)."""
    return F.split(parent_directory_name(path), " ", -1)


def last_repost_count(heat: Column) -> Column:
    """N of the last ``转发(N)`` in the heat text (newlines removed), else 0."""
    clean = F.regexp_replace(heat, "\n", "")
    n = F.regexp_extract(clean, r"(?s)^.*转发\(([0-9]+)\)", 1)
    return F.coalesce(F.when(n != "", n.try_cast("bigint")), F.lit(0).cast("bigint"))
