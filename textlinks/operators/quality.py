"""Line-level checks of saved inputs, each returning rows with sorted problem codes.

Every check is a column expression on the row itself, except the
"repeated" kinds, which compare a row with others through one grouped
aggregate joined back on its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.joins import small_side
from ..sources.saved import adjacency_fields

WHITE_EDGES = r"(?U)^\s+|\s+$"


def problem_array(checks: list[tuple[str, Column]]) -> Column:
    """Sorted array of the codes whose condition holds (NULL counts as false)."""
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in sorted(checks)]),
        lambda x: x.isNotNull(),
    )


def validate_gazetteer_lines(lines: DataFrame) -> DataFrame:
    """Gazetteer lines that would load wrongly or ambiguously, with reasons."""
    line = F.col("line")
    blank = line.rlike(r"(?U)^\s*$")
    f = F.split(line, ",", -1)
    first = f[0]
    name_key = F.lower(F.regexp_replace(first, WHITE_EDGES, ""))
    fields = lines.select("line_no", "line", blank.alias("blank"), f.alias("f"), name_key.alias("key"))
    named = fields.filter(~F.col("blank")).groupBy("key").agg(F.count(F.lit(1)).alias("uses"))
    joined = fields.join(named, "key", "left")

    def raw(i: int) -> Column:
        return F.get(F.col("f"), i)

    def bad(i: int, kind: str) -> Column:
        v = raw(i)
        return v.isNotNull() & (v != "") & v.try_cast(kind).isNull()

    def empty(i: int) -> Column:
        return raw(i).isNull() | (raw(i) == "")

    checks = [
        ("blank", F.col("blank")),
        ("field_count", F.size("f") != 9),
        ("empty_name", F.regexp_replace(F.col("f")[0], WHITE_EDGES, "") == ""),
        ("padded_name", F.col("f")[0] != F.regexp_replace(F.col("f")[0], WHITE_EDGES, "")),
        ("bad_number", bad(1, "double") | bad(2, "double") | bad(7, "double") | bad(8, "double")),
        ("no_coordinates", empty(1) | empty(2)),
        ("no_population", empty(7)),
        ("repeated_name", ~F.col("blank") & (F.col("uses") > 1)),
    ]
    out = joined.select("line_no", problem_array(checks).alias("problems"))
    return out.filter(F.size("problems") > 0)


def validate_saved_edges(edges: DataFrame, attributes: DataFrame) -> DataFrame:
    """Saved edge rows breaking the edge file's conventions, with reasons."""
    pair = [F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")]
    keyed = edges.select("line_id", "src", "dst", "weight", *pair)
    pairs = keyed.groupBy("a", "b").agg(F.count(F.lit(1)).alias("uses"))
    cities = small_side(attributes.select(F.col("city")).distinct())
    known_src = cities.select(F.col("city").alias("src"), F.lit(True).alias("src_known"))
    known_dst = cities.select(F.col("city").alias("dst"), F.lit(True).alias("dst_known"))
    joined = keyed.join(pairs, ["a", "b"], "left").join(known_src, "src", "left").join(known_dst, "dst", "left")
    w = F.col("weight")
    checks = [
        ("reversed", F.col("src") > F.col("dst")),
        ("self_loop", F.col("src") == F.col("dst")),
        ("null_weight", w.isNull()),
        ("odd_weight", w % 2 != 0),
        ("non_positive_weight", w <= 0),
        ("not_lower_case", (F.col("src") != F.lower("src")) | (F.col("dst") != F.lower("dst"))),
        ("repeated_pair", F.col("uses") > 1),
        ("unknown_vertex", F.col("src_known").isNull() | F.col("dst_known").isNull()),
    ]
    out = joined.select("line_id", problem_array(checks).alias("problems"))
    return out.filter(F.size("problems") > 0)


def validate_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Malformed or suspicious adjacency lines, with their vertex and reasons."""
    fields = adjacency_fields(lines)
    firsts = lines.groupBy("line").agg(F.min("line_id").alias("first_id"))
    joined = fields.join(firsts, "line", "left")
    line = F.col("line")
    ns = F.slice("fields", 2, F.greatest(F.size("fields") - 1, F.lit(1)))
    neighbours = F.when(F.size("fields") > 1, ns).otherwise(F.array().cast("array<string>"))
    vertex = F.when(F.size("fields") > 0, F.col("fields")[0])
    staged = joined.select("line_id", "line", "first_id", vertex.alias("vertex"), neighbours.alias("ns"))
    checks = [
        ("blank", F.col("vertex").isNull()),
        ("padded", line.rlike(r"^[ \t\r\n]|[ \t\r\n]$")),
        ("tab", line.contains("\t")),
        ("no_neighbors", F.col("vertex").isNotNull() & (F.size("ns") == 0)),
        ("repeat_neighbor", F.size(F.array_distinct("ns")) < F.size("ns")),
        ("self_loop", F.array_contains("ns", F.col("vertex"))),
        ("backward", F.exists("ns", lambda n: n < F.col("vertex"))),
        ("duplicate_line", F.col("line_id") > F.col("first_id")),
    ]
    out = staged.select("line_id", "vertex", problem_array(checks).alias("problems"))
    return out.filter(F.size("problems") > 0)
