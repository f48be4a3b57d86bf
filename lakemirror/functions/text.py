"""Text cleaning and key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_blanks(c: Column) -> Column:
    """Remove leading and trailing white space (any kind, not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    """True for NULL, empty or all-white-space text."""
    return c.isNull() | (trim_blanks(c) == "")


def clean_path(c: Column) -> Column:
    """A location path as jobs mean it: white space trimmed, then leading and trailing '/'."""
    return F.regexp_replace(trim_blanks(c), r"^/+|/+$", "")


def uri(account: Column, container: Column, path: Column) -> Column:
    """A location written ``account/container/path``."""
    return F.concat_ws("/", account, container, path)


def error_class(error: Column) -> Column:
    """Group key of an error message: request ids and everything after them dropped, case and
    runs of white space folded."""
    head = F.regexp_replace(error, r"(?is)requestid:.*$", "")
    return F.trim(F.regexp_replace(F.lower(head), r"\s+", " "))


def percent_decode(c: Column) -> Column:
    """Decode %XX escapes as UTF-8 bytes; '+' stays '+'. NULL when the escapes are malformed."""
    return F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
