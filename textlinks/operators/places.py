"""Places behind names: which one a page means, what it is written about for, which links surprise.

Entities are names. These operators bring in where the places of a name lie,
how many people live there and which words surround it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.joins import small_side
from ..functions.staging import staged
from ..functions.text import body_after_header, crawl_host, trim_control, word_tokens
from .corpus import DEFAULT_FRAGMENT, text_key

EARTH_KM = 6371.0
METRE = 0.001
# Scores closer than this many decimals are ties.
SCORE_DECIMALS = 9
# Below this share of their variance, two regressors carry one and the same signal.
COLLINEAR = 1e-12


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance of two points on a sphere, by the haversine formula."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def resolve_repeated_names(entity_sets: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """For each page and name that several places share, the place meant.

    It is the one nearest, on average, to the places of the page whose names
    are unambiguous. Places within a metre of the nearest are tied; of those,
    and where a page has no unambiguous place, the last gazetteer line wins.
    Returns doc_key, entity, places (unambiguous ones), line_no and mean_km.
    """
    located = gazetteer.where("city is not null and lat is not null and lng is not null")
    candidates = small_side(
        located.groupBy(F.lower(trim_control(F.col("city"))).alias("entity")).agg(
            F.sort_array(F.collect_list(F.struct("line_no", "lat", "lng"))).alias("at")
        )
    )
    named = entity_sets.select("doc_key", F.explode("entities").alias("entity")).join(candidates, "entity")
    single = F.size("at") == 1
    pages = named.groupBy("doc_key").agg(
        # Sorted, so that sums do not depend on the order of rows.
        F.sort_array(F.collect_list(F.when(single, F.col("at")[0]))).alias("fixed"),
        F.collect_list(F.when(~single, F.struct("entity", "at"))).alias("open"),
    )
    each = pages.select("doc_key", "fixed", F.size("fixed").cast("long").alias("places"), F.inline("open"))

    def mean_km(place: Column) -> Column:
        add = lambda total, other: total + great_circle_km(place["lat"], place["lng"], other["lat"], other["lng"])
        return F.when(F.col("places") > 0, F.aggregate("fixed", F.lit(0.0), add) / F.col("places"))

    judged = each.select(
        "doc_key", "entity", "places", F.transform("at", lambda p: F.struct(p["line_no"].alias("line_no"), mean_km(p).alias("mean_km"))).alias("judged")
    )
    nearest = judged.withColumn("least", F.array_min("judged.mean_km"))
    tied = F.filter("judged", lambda j: (F.col("places") == 0) | (j["mean_km"] <= F.col("least") + METRE))
    meant = nearest.select("doc_key", "entity", "places", F.array_max(tied).alias("meant"))
    return meant.select("doc_key", "entity", "places", "meant.line_no", "meant.mean_km")


def fit_plane(stats: dict[str, float | None]) -> tuple[float, float]:
    """Least-squares slopes of z over x and y, from their variances and covariances.

    Where x and y carry the same signal, the one that varies more explains it all.
    """
    xx, yy, xy, xz, yz = ((stats[name] or 0.0) for name in ("xx", "yy", "xy", "xz", "yz"))
    spread = xx * yy - xy * xy
    if spread > COLLINEAR * xx * yy:
        return (xz * yy - yz * xy) / spread, (yz * xx - xz * xy) / spread
    if max(xx, yy) <= COLLINEAR:
        return 0.0, 0.0
    return (xz / xx, 0.0) if xx >= yy else (0.0, yz / yy)


def unexpected_links(edges: DataFrame, attributes: DataFrame) -> DataFrame:
    """Edges with the number of documents that population and distance explain.

    The expected number follows a gravity model, fitted to all edges whose
    places have a position and a population and do not coincide. Other edges
    are left out. ``surprise`` is the logarithm of found over expected.
    """
    known = small_side(attributes.where("lat is not null and lng is not null and population > 0").select("city", "lat", "lng", "population"))
    end = lambda name: known.select(F.col("city").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in ("lat", "lng", "population")])
    placed = edges.select("src", "dst", "doc_count").join(end("src"), "src").join(end("dst"), "dst")
    km = great_circle_km(F.col("src_lat"), F.col("src_lng"), F.col("dst_lat"), F.col("dst_lng"))
    people = F.log("src_population") + F.log("dst_population")
    rows = placed.select("src", "dst", "doc_count", km.alias("km"), people.alias("x")).where(F.col("km") >= METRE)
    rows = staged(rows.withColumns({"y": F.log("km"), "z": F.log("doc_count")}), "placed-edges")
    both = lambda a, b: F.covar_pop(a, b).alias(a + b)
    means = [F.avg(c).alias(c) for c in "xyz"]
    stats = rows.agg(*means, both("x", "x"), both("y", "y"), both("x", "y"), both("x", "z"), both("y", "z")).first().asDict()
    b, c = fit_plane(stats)
    x, y, z = ((stats[name] or 0.0) for name in "xyz")
    explained = F.lit(z) + F.lit(b) * (F.col("x") - F.lit(x)) + F.lit(c) * (F.col("y") - F.lit(y))
    return rows.select("src", "dst", "doc_count", "km", F.exp(explained).alias("expected"), (F.col("z") - explained).alias("surprise"))


def place_keywords(
    pieces: DataFrame, entity_sets: DataFrame, dictionary: DataFrame, k: int = 10, fragment: str = DEFAULT_FRAGMENT
) -> DataFrame:
    """Per entity, the ``k`` words that its pages use most beyond their share.

    A word's score is n ln(n N / (P W)): n of the entity's P pages have it, and W
    of all N. Only words of page bodies that are no entities count, once a page.
    Words are counted per set of entities first, so that pages naming the same
    places are expanded once. Ties go to the lesser word.
    """
    text = F.col("text")
    passing = pieces.select(text_key(text).alias("doc_key"), crawl_host(text).alias("host"), body_after_header(text).alias("body"))
    words = passing.where(F.col("host").contains(fragment)).select("doc_key", F.explode(word_tokens(F.col("body"))).alias("word")).distinct()
    keyed = staged(entity_sets.select("doc_key", "entities", F.sha2(F.array_join("entities", " "), 256).alias("set_key")), "entity-sets")
    sets = keyed.groupBy("set_key").agg(F.first("entities").alias("entities"), F.count("*").alias("docs"))
    n_docs = keyed.count()
    counted = words.join(keyed.select("doc_key", "set_key"), "doc_key").groupBy("set_key", "word").agg(F.count("*").alias("docs"))
    names = small_side(dictionary.select(F.col("entity").alias("word")))
    counted = staged(counted.join(names, "word", "left_anti"), "words-of-sets")

    totals = counted.groupBy("word").agg(F.sum("docs").alias("in_all"))
    pages = sets.select(F.explode("entities").alias("entity"), "docs").groupBy("entity").agg(F.sum("docs").alias("pages"))
    shared = counted.join(sets.select("set_key", "entities"), "set_key").select(F.explode("entities").alias("entity"), "word", "docs")
    found = shared.groupBy("entity", "word").agg(F.sum("docs").alias("documents")).join(totals, "word").join(small_side(pages), "entity")
    lift = F.col("documents") * F.lit(float(n_docs)) / (F.col("pages") * F.col("in_all"))
    scored = found.where(lift > 1).select("entity", "word", "documents", (F.col("documents") * F.log(lift)).alias("score"))
    order = Window.partitionBy("entity").orderBy(F.round("score", SCORE_DECIMALS).desc(), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")
