"""Small text expressions shared by all layers. Trimming removes U+0020 only, as in SQL."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check that ``text`` is neither null nor empty. The result is never null."""
    return F.isnotnull(text) & (F.octet_length(text) > 0)


def fold(text: Column | str) -> Column:
    """Normalize a name for comparison by lowercasing and trimming it."""
    return F.trim(F.lower(text))


def replace_prefix(text: Column | str, old_prefix: str, new_prefix: str) -> Column:
    """Replace ``old_prefix`` with ``new_prefix``. Assumes that ``text`` starts with ``old_prefix``."""
    return F.concat(F.lit(new_prefix), F.substr(text, F.lit(len(old_prefix) + 1)))


def url_host(url: Column) -> Column:
    """Return the lowercased authority of ``url``, or null if it has no scheme separator."""
    return F.when(
        url.contains("://"), F.lower(F.regexp_extract(url, "://([^/?#]*)", 1))
    )
