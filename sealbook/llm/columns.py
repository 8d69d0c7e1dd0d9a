"""Column expressions for text, arrays and URLs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"

_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
# Match the last two labels, or three for country-code second-level domains, as in `shop.co.uk`.
_DOMAIN = (
    r"(?:^|\.)([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.0-9][^.]*))$"
)


def null_to_empty(col_name: str) -> Column:
    """Replace nulls in a string column with empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def readable(col_name: str) -> Column:
    """Apply `null_to_empty` and replace invalid UTF-8 with U+FFFD.

    Spark strings can hold bytes that Python cannot decode, so one bad value could fail the job.
    """
    return F.make_valid_utf8(null_to_empty(col_name))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(f"[^{WHITESPACE}]+")).cast("long")


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    for character in WHITESPACE:
        text = F.replace(text, F.lit(character))
    return text


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark re-evaluates expressions inside a higher-order function's lambda for every array
    element, which makes processing long texts quadratic.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def extract_host(url: Column) -> Column:
    """Extract a URL's lowercase host without userinfo, port or trailing dot; null if absent."""
    return F.nullif(
        F.rtrim(F.regexp_extract(F.lower(url), _HOST, 1), F.lit(".")), F.lit("")
    )


def extract_domain(host: Column) -> Column:
    """Extract the registered domain. IP addresses and single-label hosts are returned as is."""
    return F.coalesce(F.nullif(F.regexp_extract(host, _DOMAIN, 1), F.lit("")), host)


def extract_tld(host: Column) -> Column:
    """Extract the top-level domain, e.g. `com`; null for IP addresses and single-label hosts."""
    return F.nullif(F.regexp_extract(host, r"\.([^.0-9][^.]*)$", 1), F.lit(""))
