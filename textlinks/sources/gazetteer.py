"""Gazetteer sources: the entity dictionary and typed place rows.

The gazetteer is a headerless CSV of ``city,lat,lng,country,iso2,admin,
capital,population,population_proper`` lines with no quoting. Two readings
of it are used: the crawl job's dictionary loader (first field only) and the
map's typed table. Both accept a DataFrame of raw lines (``line`` and, for
the typed table, a ``line_no`` order column) so that files and tables are
read alike; :func:`lines.numbered_lines` gives that frame for a file or folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_control

GAZETTEER_FIELDS = [
    "city",
    "lat",
    "lng",
    "country",
    "iso2",
    "admin",
    "capital",
    "population",
    "population_proper",
]
DOUBLE_FIELDS = {"lat", "lng"}
LONG_FIELDS = {"population", "population_proper"}


def load_dictionary(lines: DataFrame, line: str = "line") -> DataFrame:
    """Distinct entities: the first comma field of each line, trimmed, lower-cased.

    Trailing commas are removed first and lines with fewer than two fields are
    skipped, so 'Solo', 'Foo,,' and blank lines give nothing.
    """
    fields = F.split(F.regexp_replace(F.col(line), ",+$", ""), ",", -1)
    parsed = lines.select(fields.alias("f")).filter(F.size("f") >= 2)
    return parsed.select(F.lower(trim_control(F.col("f")[0])).alias("entity")).distinct()


def scan_gazetteer(lines: DataFrame, line: str = "line", line_no: str = "line_no") -> DataFrame:
    """Typed gazetteer rows, one per non-blank line, fields assigned in order.

    Missing and empty fields are NULL; numbers that do not parse are NULL;
    nothing is trimmed, and ``city`` is lower-cased.
    """
    text = F.col(line)
    kept = lines.filter(~text.rlike(r"^\s*$")).select(
        F.col(line_no).alias("line_no"), F.split(text, ",", -1).alias("f")
    )

    def field(i: int, name: str):
        raw = F.nullif(F.get(F.col("f"), i), F.lit(""))
        if name in DOUBLE_FIELDS:
            return raw.try_cast("double").alias(name)
        if name in LONG_FIELDS:
            return raw.try_cast("long").alias(name)
        if name == "city":
            return F.lower(raw).alias(name)
        return raw.alias(name)

    return kept.select("line_no", *[field(i, n) for i, n in enumerate(GAZETTEER_FIELDS)])


def attribute_lookup(gazetteer: DataFrame) -> DataFrame:
    """One row per city: lat, lng and population from its last line.

    Repeated names keep the row with the greatest ``line_no``, even where that
    row's values are NULL.
    """
    named = gazetteer.filter(F.col("city").isNotNull())
    last = named.groupBy("city").agg(
        F.max_by(F.struct("lat", "lng", "population", "line_no"), F.col("line_no")).alias("r")
    )
    return last.select("city", "r.lat", "r.lng", "r.population", "r.line_no")


def gazetteer_duplicate_names(gazetteer: DataFrame) -> DataFrame:
    """Cities on two or more lines, their line numbers and the winning line."""
    named = gazetteer.filter(F.col("city").isNotNull())
    grouped = named.groupBy("city").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sort_array(F.collect_list("line_no")).alias("line_nos"),
        F.max("line_no").alias("winning_line_no"),
    )
    return grouped.filter(F.col("lines") >= 2)
