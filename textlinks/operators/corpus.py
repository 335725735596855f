"""Per-record operators over crawl pieces: hosts, domain filters, counts, quality.

Inputs are piece tables (``segment``, ``piece_no``, ``text``) from
:mod:`textlinks.sources.crawl`, or the raw record table for record-level
checks. Grouping by text always goes through a SHA-256 key, so shuffles carry
32-byte keys instead of whole pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import small_side
from ..functions.text import (
    CRLF,
    HEADER_END,
    RECORD_MARKER,
    contains_fragment,
    crawl_host,
    header_block,
    header_value,
    url_host,
)

DEFAULT_FRAGMENT = ".au"
CONVERSION_LINE = r"(?m)^WARC-Type: conversion$"


def text_key(text) -> F.Column:
    """Key equal for equal texts and, in practice, different for different ones."""
    return F.sha2(text, 256)


def extract_domain(pieces: DataFrame) -> DataFrame:
    """Host of each piece's first target-URI header, as the crawl job parses it."""
    return pieces.select("segment", "piece_no", crawl_host(F.col("text")).alias("host"))


def filter_domain(pieces: DataFrame, fragment: str = DEFAULT_FRAGMENT) -> DataFrame:
    """Pieces whose host contains ``fragment`` (case-sensitive substring)."""
    return extract_domain(pieces).filter(contains_fragment(F.col("host"), fragment))


def filter_domain_suffix(pieces: DataFrame, suffix: str = DEFAULT_FRAGMENT) -> DataFrame:
    """Pieces whose URL host, parsed properly and lower-cased, ends with ``suffix``.

    This is the corrected domain filter: ports, capitals and hyphens do not
    hide a host, and hosts that merely contain the suffix elsewhere fail.
    """
    bare = suffix[1:] if suffix.startswith(".") else suffix
    with_url = pieces.select(
        "segment", "piece_no", header_value(F.col("text"), "WARC-Target-URI").alias("url")
    )
    with_host = with_url.select("*", url_host(F.col("url")).alias("host"))
    keep = F.col("host").endswith(suffix) | (F.col("host") == bare)
    return with_host.filter(F.coalesce(keep, F.lit(False)))


def with_passing(pieces: DataFrame, fragment: str = DEFAULT_FRAGMENT) -> DataFrame:
    """Add ``host`` and ``passes`` (host contains the fragment) to pieces."""
    return pieces.select(
        "*", crawl_host(F.col("text")).alias("host")
    ).withColumn("passes", contains_fragment(F.col("host"), fragment))


def corpus_counts(pieces: DataFrame, fragment: str = DEFAULT_FRAGMENT) -> DataFrame:
    """One row: all records, and those whose host passes the domain filter."""
    flagged = with_passing(pieces.select("text"), fragment)
    return flagged.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("passes")).alias("passing"),
    )


def corpus_counts_by_segment(pieces: DataFrame, fragment: str = DEFAULT_FRAGMENT) -> DataFrame:
    """Records and passing records of each crawl file."""
    flagged = with_passing(pieces.select("segment", "text"), fragment)
    return flagged.groupBy("segment").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("passes")).alias("passing"),
    )


def page_flags(pieces: DataFrame) -> DataFrame:
    """Add ``is_page`` (a 'WARC-Type: conversion' line) and ``uri`` to pieces."""
    return pieces.select(
        "*",
        F.col("text").rlike(CONVERSION_LINE).alias("is_page"),
        header_value(F.col("text"), "WARC-Target-URI").alias("uri"),
    )


def unparsed_host_records(pieces: DataFrame) -> DataFrame:
    """Pages whose host the crawl job cannot read, with the reason.

    reason is 'no_uri' when the page has no target-URI header line and
    'unparsed' when it has one the host pattern does not accept.
    """
    pages = page_flags(pieces).filter(F.col("is_page"))
    lost = pages.select("segment", "piece_no", "uri", crawl_host(F.col("text")).alias("host")).filter(
        F.col("host").isNull()
    )
    return lost.select(
        "segment",
        "piece_no",
        "uri",
        F.when(F.col("uri").isNull(), F.lit("no_uri")).otherwise(F.lit("unparsed")).alias("reason"),
    )


def exact_duplicate_records(pieces: DataFrame) -> DataFrame:
    """Non-empty piece texts that occur more than once, with their first occurrence."""
    keyed = pieces.filter(F.col("text") != "").select(
        "segment", "piece_no", text_key(F.col("text")).alias("k")
    )
    grouped = keyed.groupBy("k").agg(
        F.min(F.struct("segment", "piece_no")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("segment").alias("segments"),
    )
    return grouped.filter(F.col("copies") >= 2).select(
        F.col("first.segment").alias("segment"),
        F.col("first.piece_no").alias("piece_no"),
        "copies",
        "segments",
    )


def page_bodies(pieces: DataFrame) -> DataFrame:
    """Pages with a blank line: url and body (text after it, trailing CR/LF removed)."""
    text = F.col("text")
    pos = F.instr(text, HEADER_END)
    pages = pieces.filter(text.contains("WARC-Type: conversion") & (pos > 0))
    return pages.select(
        header_value(text, "WARC-Target-URI").alias("url"),
        F.regexp_replace(text.substr(pos + F.lit(4), F.lit(2_147_483_647)), r"[\r\n]+$", "").alias("body"),
    )


def mirrored_bodies(pieces: DataFrame) -> DataFrame:
    """Page bodies served under two or more distinct URLs.

    Bodies are counted by key; only those found to be mirrored are moved.
    """
    bodies = page_bodies(pieces).filter(F.col("body") != "").withColumn("key", text_key(F.col("body")))
    counted = bodies.groupBy("key").agg(F.count_distinct("url").alias("urls"), F.count(F.lit(1)).alias("pages"))
    mirrored = small_side(counted.filter(F.col("urls") >= 2))
    texts = bodies.join(mirrored.select("key"), "key", "left_semi").groupBy("key").agg(F.any_value("body").alias("body"))
    return texts.join(mirrored, "key").select("body", "urls", "pages")


def host_page_counts(pieces: DataFrame, fragment: str = DEFAULT_FRAGMENT) -> DataFrame:
    """Per host: pieces, distinct documents, and whether it passes the filter."""
    hosts = pieces.select(crawl_host(F.col("text")).alias("host"), text_key(F.col("text")).alias("k")).filter(
        F.col("host").isNotNull()
    )
    return hosts.groupBy("host").agg(
        F.count(F.lit(1)).alias("pieces"),
        F.count_distinct("k").alias("documents"),
    ).select("host", "pieces", "documents", F.col("host").contains(fragment).alias("passes"))


def row_problems(records: DataFrame) -> DataFrame:
    """Structural checks of each delivered row, computed where the row lies.

    Columns: segment, record_no, warc_type and problems (sorted codes of this
    row's own faults, possibly empty). Repeats are judged in
    :func:`record_problems`.
    """
    content = F.col("content")
    head = header_block(content)
    pos = F.instr(content, HEADER_END)
    body_raw = F.when(pos > 0, content.substr(pos + F.lit(4), F.lit(2_147_483_647)))
    raw = F.col("_body")
    body = F.when(raw.endswith(HEADER_END), raw.substr(F.lit(1), F.length(raw) - 4)).otherwise(raw)
    declared = F.regexp_extract(head, r"(?m)^Content-Length: ([^\r\n]*)", 1)
    has_length = head.rlike(r"(?m)^Content-Length: ")
    staged = records.select(
        "segment",
        "record_no",
        "content",
        header_value(content, "WARC-Type").alias("warc_type"),
        head.alias("_head"),
        body_raw.alias("_body"),
        declared.alias("_declared"),
        has_length.alias("_has_length"),
    ).withColumn("_body_trim", body)
    date_line = r"(?m)^WARC-Date: \d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
    length_ok = F.col("_has_length") & (
        F.col("_declared").try_cast("long") == F.octet_length(F.coalesce(F.col("_body_trim"), F.lit("")))
    )
    checks = [
        ("bad_date", ~F.col("_head").rlike(date_line)),
        ("length_mismatch", ~F.coalesce(length_ok, F.lit(False))),
        ("marker_in_body", F.coalesce(F.col("_body").contains(RECORD_MARKER), F.lit(False))),
        ("no_blank_line", F.col("_body").isNull()),
        ("no_marker", ~F.col("content").startswith(RECORD_MARKER + CRLF)),
        ("no_type", ~F.col("_head").rlike(r"(?m)^WARC-Type: ")),
        (
            "no_uri",
            (F.coalesce(F.col("warc_type"), F.lit("")) == "conversion")
            & ~F.col("_head").rlike(r"(?m)^WARC-Target-URI: "),
        ),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in sorted(checks)]),
        lambda x: x.isNotNull(),
    )
    return staged.select("segment", F.col("record_no").cast("int"), "warc_type", problems.alias("problems"))


def record_problems(records: DataFrame) -> DataFrame:
    """Checks of every record, one row per (segment, record_no).

    Each row is checked in place; only the small results are grouped, so
    folding the copies of a record never moves its text. A record delivered
    more than once also gets 'repeated' (the last code in sorted order).
    """
    folded = row_problems(records).groupBy("segment", "record_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("warc_type").alias("warc_type"),
        F.first("problems").alias("problems"),
    )
    problems = F.when(F.col("copies") > 1, F.concat("problems", F.array(F.lit("repeated")))).otherwise(
        F.col("problems")
    )
    return folded.select("segment", "record_no", "warc_type", problems.alias("problems"))


def validate_wet_records(records: DataFrame) -> DataFrame:
    """Records with at least one structural problem, with sorted problem codes."""
    return record_problems(records).filter(F.size("problems") > 0)

