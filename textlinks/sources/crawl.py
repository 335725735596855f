"""Crawl sources: WET files on disk or object storage, or a table of records.

A crawl file is cut into *pieces* at every occurrence of the literal record
marker ``WARC/1.0``. Piece 0 is the (normally empty) text before the first
marker, and a body that quotes the marker is cut there too. Every piece is a
record for counting purposes.

Two inputs are supported:

* files, read with Spark's text reader (plain or gzip, any Hadoop file
  system), either whole (:func:`read_text_files`) or streamed record by record
  with the marker as line separator (:func:`read_crawl_pieces`);
* a table with one row per delivered record (``segment``, ``record_no``,
  ``content``), which :func:`record_pieces` cuts exactly as if the rows of a
  segment had been joined in ``record_no`` order into one file, without ever
  building that file text in one task.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import RECORD_MARKER, count_literal, split_literal
from ..functions.staging import staged
from ..session import checkpoint_dir

# Records per block of a file, and blocks per group of blocks: together they
# bound the rows any one task orders, however large a single file is.
BLOCK_ROWS = 512
GROUP_BLOCKS = 4096


def _block_offsets(summary: DataFrame, group_blocks: int) -> DataFrame:
    """Per block: markers in earlier blocks of its file, and the last earlier marked block.

    Running totals are taken in two levels, over groups of ``group_blocks``
    blocks and then within each group, so no task orders more than one
    group's blocks or one file's groups.
    """
    blocks = summary.withColumn("group", F.floor(F.col("block") / F.lit(group_blocks)))
    marked = F.when(F.col("block_markers") > 0, F.col("block"))
    per_group = blocks.groupBy("segment", "group").agg(
        F.sum("block_markers").alias("group_markers"), F.max(marked).alias("group_last_marked")
    )
    groups_before = Window.partitionBy("segment").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    group_info = per_group.select(
        "segment",
        "group",
        F.coalesce(F.sum("group_markers").over(groups_before), F.lit(0)).alias("group_base"),
        F.max("group_last_marked").over(groups_before).alias("group_prev_marked"),
    )
    in_group = Window.partitionBy("segment", "group").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.select(
        "segment",
        "group",
        "block",
        "conts",
        F.coalesce(F.sum("block_markers").over(in_group), F.lit(0)).alias("in_base"),
        F.max(marked).over(in_group).alias("in_prev_marked"),
    )
    return totals.join(group_info, ["segment", "group"]).select(
        "segment",
        "block",
        "conts",
        (F.col("group_base") + F.col("in_base")).alias("base"),
        F.coalesce(F.col("in_prev_marked"), F.col("group_prev_marked")).alias("prev_marked_block"),
    )

PIECE_COLUMNS = ["segment", "piece_no", "text"]


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path`` (a file, folder or object-store prefix).

    Plain and gzip files are read alike; ``path`` is relative to the folder
    given (the file name when ``path`` is a single file), with '/' separators.
    Columns: path, text (the whole decoded content, line ends kept).
    """
    df = (
        spark.read.text(path, wholetext=True, recursiveFileLookup=True)
        .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("text"))
    )
    return df.select(_relative_path(F.col("file_path"), path).alias("path"), "text")


def _relative_path(file_uri, base: str):
    """Strip the scheme and the base folder from a file URI."""
    base_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*", "", base).rstrip("/")
    base_path = re.sub(r"^file:", "", base_path)
    # The URI is percent-encoded; a plus sign in it stands for itself.
    file_uri = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    # The URI holds the base folder followed by '/' and the relative path; a
    # single file as base leaves only its own name.
    pattern = "^.*?" + re.escape(base_path) + "(?:/(.*))?$"
    rel = F.regexp_extract(file_uri, pattern, 1)
    return F.when(rel == "", F.regexp_extract(file_uri, r"([^/]*)$", 1)).otherwise(rel)


def read_crawl_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Pieces of every crawl file under ``path``, streamed record by record.

    Spark's text reader with the marker as its line separator yields the
    pieces of each file without holding a whole file in memory, and plain
    files are split across tasks. Columns: segment (the file path), text.
    Pieces carry no number here; use :func:`record_pieces` when positions
    are needed. As with Java's ``String.split``, an empty piece after a marker
    that ends the file is not produced.
    """
    return (
        spark.read.text(path, lineSep=RECORD_MARKER, recursiveFileLookup=True)
        .select(F.col("_metadata.file_path").alias("segment"), F.col("value").alias("text"))
    )


def pieces_of_texts(files: DataFrame, key: str = "path", text: str = "text") -> DataFrame:
    """Cut whole file texts (one row per file) into numbered pieces."""
    return files.select(
        F.col(key).alias("segment"),
        F.posexplode(split_literal(F.col(text), RECORD_MARKER)).alias("piece_no", "text"),
    ).select("segment", F.col("piece_no").cast("long"), "text")


def irregular_segments(records: DataFrame) -> DataFrame:
    """Files with a row that continues the record of the row before it."""
    text = F.col("content")
    return records.filter((text != "") & ~text.startswith(RECORD_MARKER)).select("segment").distinct()


def with_surroundings(parts: DataFrame, place: list[str], reach: int) -> DataFrame:
    """Add to each part of a text the characters next to it: before and after.

    ``place`` names the columns that tell where a part lies, from the text's own
    key down to the number within the innermost block. A part has its first and
    last ``reach`` characters as head and tail, and is not empty. Neighbours are
    read within a block; across blocks, from the heads and tails of whole blocks.
    """
    *outer, number = place
    order = Window.partitionBy(*outer).orderBy(number)
    join = lambda ends, first, last: F.array_join(F.collect_list(ends).over(order.rowsBetween(first, last)), "")
    seen = parts.select("*", join("tail", -reach, -1).alias("_before"), join("head", 1, reach).alias("_after"))
    before, after = F.col("_before"), F.col("_after")
    if len(outer) > 1:
        listed = F.sort_array(F.collect_list(F.struct(number, "head", "tail")))
        ends = parts.groupBy(*outer).agg(listed.alias("parts")).select(
            *outer,
            F.left(F.array_join(F.slice("parts.head", 1, reach), ""), F.lit(reach)).alias("head"),
            F.right(F.array_join(F.slice("parts.tail", -F.least(F.size("parts"), F.lit(reach)), F.lit(reach)), ""), F.lit(reach)).alias("tail"),
        )
        around = with_surroundings(ends, outer, reach).select(*outer, F.col("before").alias("_outer_before"), F.col("after").alias("_outer_after"))
        seen = seen.join(around, outer)
        before, after = F.concat("_outer_before", before), F.concat(after, "_outer_after")
    return seen.select(*parts.columns, F.right(before, F.lit(reach)).alias("before"), F.left(after, F.lit(reach)).alias("after"))


def join_split_markers(rows: DataFrame, block_rows: int = BLOCK_ROWS, group_blocks: int = GROUP_BLOCKS) -> DataFrame:
    """Move each marker that lies across rows into the row where it ends.

    Every row is seen with as many characters of its neighbours as a marker
    can reach into. Markers are overwritten there by as many placeholders
    (code points that no text may contain), of which the row keeps its own.
    A task holds one block of a file's rows; of other blocks it sees the edges.
    Copies of a row become one row with the text of all, as a marker can also
    lie across two copies, which then differ.
    """
    reach = len(RECORD_MARKER) - 1
    inside, last = "\ufdd0", "\ufdd1"
    text = F.col("content")
    block = F.floor(F.col("record_no") / F.lit(block_rows))
    place = ["segment", "group", "block", "record_no"]
    placed = rows.filter(text != "").select("segment", F.floor(block / F.lit(group_blocks)).alias("group"), block.alias("block"), "record_no", "content")
    # Grouped and ordered within the same partitions, so the text is shuffled once.
    copies = placed.repartition(*place[:-1]).groupBy(*place).agg(F.first("content").alias("content"), F.count("*").cast("int").alias("copies"))
    parts = copies.select(*place, F.repeat(text, F.col("copies")).alias("content"))
    parts = parts.withColumns({"head": F.left(text, F.lit(reach)), "tail": F.right(text, F.lit(reach))})
    seen = with_surroundings(parts, place, reach)
    marked = F.replace(F.concat("before", "content", "after"), F.lit(RECORD_MARKER), F.lit(inside * reach + last))
    own = F.substr(marked, F.length("before") + 1, F.length("content"))
    whole = F.replace(F.replace(own, F.lit(inside), F.lit("")), F.lit(last), F.lit(RECORD_MARKER))
    return seen.select("segment", "record_no", whole.alias("content")).unionByName(rows.filter(text == ""))


def piece_texts(records: DataFrame) -> DataFrame:
    """The pieces of a record table without their numbers: segment and text.

    Rows of files whose rows all begin a record are cut where they lie, so
    their text is never shuffled. Only files with continued records go through
    :func:`record_pieces`.
    """
    rows = records.select("segment", "record_no", "content")
    irregular = staged(irregular_segments(rows), "irregular-segments")
    some = not irregular.isEmpty()
    regular = rows.join(irregular, "segment", "left_anti") if some else rows
    cut = F.slice(split_literal(F.col("content"), RECORD_MARKER), F.lit(2), F.lit(2_147_483_647))
    pieces = regular.select("segment", F.explode(cut).alias("text"))
    leads = regular.select("segment").distinct().withColumn("text", F.lit(""))
    pieces = pieces.unionByName(leads)
    if some:
        pieces = pieces.unionByName(record_pieces(rows.join(irregular, "segment", "left_semi")).select("segment", "text"))
    return pieces


def record_pieces(
    records: DataFrame,
    segment: str = "segment",
    order: str = "record_no",
    content: str = "content",
    block_rows: int = BLOCK_ROWS,
    group_blocks: int = GROUP_BLOCKS,
    shorten: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Cut a table of delivered crawl records into the pieces of its files.

    A file is one ``segment`` value; its text is the ``content`` of its rows in
    ``order``, a row delivered twice counting twice (copies must be equal).
    Returns segment, piece_no (0-based position in the file) and text.
    Markers may lie across rows.

    ``shorten`` replaces each piece's text by what the caller needs of it.
    Where all rows of a file begin a record, this happens before the shuffle.

    Plan: a file's rows are grouped into blocks of ``block_rows`` records, so
    no task ever holds more than one block of a file, however large the file.

    * A narrow pass reads the text once without shuffling it: it counts the
      markers of each row and keeps only the rare *continuation* fragments
      (text before the first marker of a row that does not start with one).
      It is summarised to one row per block and checkpointed to the session's
      checkpoint folder (this runs a Spark job when the frame is built).
      Running totals over rows of a block, and over the block rows in two
      levels (groups of blocks, then blocks within a group), give every row
      the number of the first piece it starts and tell which piece (and
      block) each continuation extends.
    * The main pass shuffles the text once, by (segment, block), numbers each
      row's pieces with a window, and appends continuations through a join on
      (segment, block), which keeps that partitioning, so the text is not
      shuffled again.
    """
    rows = records.select(
        F.col(segment).alias("segment"),
        F.col(order).cast("long").alias("record_no"),
        F.col(content).alias("content"),
    )
    irregular = staged(irregular_segments(rows), "irregular-segments")
    if not irregular.isEmpty():
        joined = staged(join_split_markers(rows.join(irregular, "segment", "left_semi"), block_rows, group_blocks), "joined-markers")
        whole = _number_pieces(joined, block_rows, group_blocks, None)
        if shorten:
            whole = whole.withColumn("text", shorten(F.col("text")))
        rows = rows.join(irregular, "segment", "left_anti")
        return _number_pieces(rows, block_rows, group_blocks, shorten).unionByName(whole)
    return _number_pieces(rows, block_rows, group_blocks, shorten)


def _number_pieces(
    rows: DataFrame, block_rows: int, group_blocks: int, shorten: Callable[[Column], Column] | None
) -> DataFrame:
    """Cut and number the pieces of rows whose markers are whole.

    With ``shorten``, every row must begin with a marker.
    """
    rows = rows.withColumn("block", F.floor(F.col("record_no") / F.lit(block_rows)))

    # Narrow pass: marker counts per row and the rare continuation fragments,
    # summarised to one row per block and checkpointed (a small table).
    checkpoint_dir(rows.sparkSession)
    starts = F.col("content").startswith(RECORD_MARKER)
    narrow = rows.select(
        "segment",
        "block",
        "record_no",
        count_literal(F.col("content"), RECORD_MARKER).alias("markers"),
        F.when(~starts, F.substring_index(F.col("content"), RECORD_MARKER, 1)).alias("lead_text"),
    )
    rows_before = Window.partitionBy("segment", "block").orderBy("record_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    counted = narrow.select("*", F.coalesce(F.sum("markers").over(rows_before), F.lit(0)).alias("in_block"))
    summary = (
        counted.groupBy("segment", "block")
        .agg(
            F.sum("markers").alias("block_markers"),
            F.collect_list(
                F.when(F.col("lead_text") != "", F.struct("record_no", "in_block", "lead_text"))
            ).alias("conts"),
        )
        .checkpoint()
    )
    block_info = _block_offsets(summary, group_blocks)
    conts = block_info.select(
        "segment", "block", "base", "prev_marked_block", F.explode("conts").alias("c")
    ).select(
        "segment",
        (F.col("base") + F.col("c.in_block")).alias("piece_no"),
        F.when(F.col("c.in_block") > 0, F.col("block")).otherwise(F.col("prev_marked_block")).alias("owner"),
        F.struct(F.col("c.record_no").alias("record_no"), F.col("c.lead_text").alias("lead_text")).alias("part"),
    )
    tails = conts.groupBy("segment", "owner", "piece_no").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list("part")), lambda p: p["lead_text"]), ""
        ).alias("tail")
    )
    tails_by_block = (
        tails.filter(F.col("owner").isNotNull())
        .groupBy("segment", F.col("owner").alias("block"))
        .agg(F.map_from_entries(F.collect_list(F.struct("piece_no", "tail"))).alias("tails"))
    )

    # Main pass: the one shuffle of the text, or of what is needed of it.
    frags = split_literal(F.col("content"), RECORD_MARKER)
    split = rows.select(
        "segment", "block", "record_no", (F.transform(frags, shorten) if shorten else frags).alias("frags")
    ).repartition("segment", "block")
    in_order = Window.partitionBy("segment", "block").orderBy("record_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    counted_rows = split.select(
        "*", F.coalesce(F.sum(F.size("frags") - 1).over(in_order), F.lit(0)).alias("in_block")
    )
    placed = counted_rows.join(block_info.select("segment", "block", "base"), ["segment", "block"]).join(
        tails_by_block, ["segment", "block"], "left"
    )
    heads = placed.select(
        "segment",
        (F.col("base") + F.col("in_block")).alias("first_no"),
        "tails",
        F.posexplode("frags").alias("pos", "text"),
    ).filter(F.col("pos") >= 1)
    piece_no = F.col("first_no") + F.col("pos")
    pieces = heads.select(
        "segment",
        piece_no.alias("piece_no"),
        F.concat("text", F.coalesce(F.element_at(F.col("tails"), piece_no), F.lit(""))).alias("text"),
    )

    lead_tails = tails.filter(F.col("owner").isNull()).select("segment", F.col("tail").alias("lead"))
    leads = (
        block_info.filter(F.col("base") == 0)
        .select("segment")
        .distinct()
        .join(lead_tails, "segment", "left")
        .select("segment", F.lit(0).cast("long").alias("piece_no"), F.coalesce("lead", F.lit("")).alias("text"))
    )
    return pieces.unionByName(leads)
