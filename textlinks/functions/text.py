"""Column expressions for crawl text: record markers, headers, hosts and tokens.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Record marker of the WARC/WET format; records are cut at every occurrence.
RECORD_MARKER = "WARC/1.0"
CRLF = "\r\n"
# End of a record's header block.
HEADER_END = "\r\n\r\n"

# Host as the crawl job reads it: the run of a-z, digits and dots after the
# scheme of a target-URI header, which must be followed by '/'.
DOMAIN_PATTERN = r"WARC-Target-URI: https?://([a-z0-9.]*)/"

# Scheme, optional user info, then the host: a bracketed address or all up to
# the port or the end of the authority.
URL_HOST_PATTERN = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"

# Tokens are maximal runs of ASCII letters, ASCII digits and '_'. Java's \W
# is exactly the complement of that set (it is ASCII-only unless Unicode
# classes are switched on), and it matches an order of magnitude faster than
# the equivalent bracket expression.
TOKEN_SEPARATOR = r"\W+"

# Crawl date format of the 'WARC-Date' header.
WARC_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def java_literal(text: str) -> str:
    """Quote ``text`` so a Java regular expression matches it literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def split_literal(col: Column, literal: str) -> Column:
    """Split at every occurrence of ``literal``, keeping empty pieces."""
    return F.split(col, java_literal(literal), -1)


def count_literal(col: Column, literal: str) -> Column:
    """Number of non-overlapping occurrences of ``literal`` in ``col``."""
    removed = F.length(col) - F.length(F.replace(col, F.lit(literal), F.lit("")))
    return (removed / len(literal)).cast("long")


def header_block(text: Column) -> Column:
    """Text before the first blank line (CRLF CRLF); the whole text if none."""
    return F.substring_index(text, HEADER_END, 1)


def body_after_header(text: Column) -> Column:
    """Text after the first CRLF CRLF; NULL when the text has no blank line."""
    pos = F.instr(text, HEADER_END)
    return F.when(pos > 0, text.substr(pos + F.lit(4), F.lit(2_147_483_647)))


def header_value(text: Column, name: str) -> Column:
    """Value of the first header line ``name: value`` (up to the line end).

    Header lines are the lines before the first blank line. NULL when absent.
    """
    pattern = r"(?m)^" + java_literal(name + ": ") + r"([^\r\n]*)"
    block = header_block(text)
    return F.when(block.rlike(pattern), F.regexp_extract(block, pattern, 1))


def crawl_host(text: Column) -> Column:
    """Host of the first target-URI header, read the way the crawl job reads it.

    NULL when nothing matches or the matched host is empty; case is not folded.
    """
    return F.nullif(F.regexp_extract(text, DOMAIN_PATTERN, 1), F.lit(""))


def host_header(text: Column) -> Column:
    """The part of a text that :func:`crawl_host` reads; empty if there is none."""
    return F.regexp_extract(text, DOMAIN_PATTERN, 0)


def url_host(url: Column) -> Column:
    """Host of a URL without user info and port, lower-cased; NULL when none.

    Only the authority is read, so irregular characters in the host or after
    it do not hide the host.
    """
    return F.nullif(F.lower(F.regexp_extract(url, URL_HOST_PATTERN, 1)), F.lit(""))


def contains_fragment(host: Column, fragment: str) -> Column:
    """Case-sensitive substring test; a NULL host never passes."""
    return F.coalesce(host.contains(fragment), F.lit(False))


def crawl_time(value: Column) -> Column:
    """Parse a 'yyyy-MM-ddTHH:mm:ssZ' value as a UTC instant; NULL if unreadable."""
    parsed = F.try_to_timestamp(value, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(value.rlike(WARC_DATE_PATTERN), parsed)


def crawl_day(value: Column) -> Column:
    """UTC calendar day of a 'yyyy-MM-ddTHH:mm:ssZ' value; NULL if unreadable."""
    return F.when(crawl_time(value).isNotNull(), F.to_date(value.substr(1, 10)))


def word_tokens(text: Column, fold: bool = True) -> Column:
    """Array of word tokens, in text order, with no empty token.

    They are lower-cased unless ``fold`` is false.

    Every separator run becomes one space before lower-casing, so characters
    outside ASCII (the Kelvin sign included) always separate tokens and never
    turn into letters. Built from code-generated string functions only.
    """
    spaced = F.trim(F.regexp_replace(text, TOKEN_SEPARATOR, " "))
    spaced = F.lower(spaced) if fold else spaced
    return F.when(spaced == "", F.array().cast("array<string>")).otherwise(F.split(spaced, " "))


def trim_control(col: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(col, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
