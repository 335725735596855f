"""Quality rules: fixed base rules, then robust outliers among like documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textlinks.functions.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30

# Part of a group that the estimate rests on, and how often it is refined.
CORE = 0.75
STEPS = 4
# A core of three quarters shows this part less spread in four dimensions than
# the whole group has, if it is normal.
CONSISTENCY = 1.485
# Groups with fewer documents have no estimate of their own.
LEAST_DOCS = 20
# Distance, in robust standard deviations, beyond which a document is rejected.
FARTHEST = 8.0
# What is compared, and the least standard deviation taken for it. Without it,
# a group whose core has no symbols at all would reject a single one.
FEATURES = {
    "length": ("ln(n_words)", 0.5),
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "symbols": ("ln(1 + 100 * n_symbols / word_chars)", 0.2),
    "dup_lines": ("ln(1 + n_dup_lines)", 0.5),
}
NAMES = list(FEATURES)
# Documents that are judged together: one source of a language (level 0), a
# whole language (level 1, source null) or all (level 2, both null).
GROUP = ["level", "lang", "source"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in one text.

    Windows are compared by hash. Only if two are equal are they sorted, to
    find their places and how many words these cover together.
    """

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = let(
            ordered,
            lambda o: F.sort_array(
                F.transform(
                    F.filter(
                        o,
                        lambda x, i: F.coalesce(F.get(o, i - 1)["h"] == x["h"], F.lit(False))
                        | F.coalesce(F.get(o, i + 1)["h"] == x["h"], F.lit(False)),
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        steps = let(places, lambda p: F.transform(p, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    hashes = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]),
        ),
    )
    count = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, count).otherwise(0)


def text_statistics(docs: DataFrame, *also: str) -> DataFrame:
    """doc_id, lang, source, the columns ``also`` and the base figures of each text, all long."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.transform(F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)), lambda x: F.xxhash64(x))
    figures = let(
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    return docs.select(
        "doc_id",
        "lang",
        "source",
        *also,
        figures.alias("figures"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", "lang", "source", *also, "figures.*", "n_symbols", "n_dup_lines")


def moments(core: DataFrame) -> DataFrame:
    """Per group: means, and the Cholesky factor of the features' covariance."""
    pairs = [(a, b) for i, a in enumerate(NAMES) for b in NAMES[: i + 1]]
    out = core.groupBy(*GROUP).agg(
        *[F.avg(a).alias(f"mean_{a}") for a in NAMES],
        *[F.covar_pop(a, b).alias(f"cov_{a}_{b}") for a, b in pairs],
    )
    for i, a in enumerate(NAMES):
        for j, b in enumerate(NAMES[: i + 1]):
            rest = F.col(f"cov_{a}_{b}")
            for c in NAMES[:j]:
                rest = rest - F.col(f"root_{a}_{c}") * F.col(f"root_{b}_{c}")
            least = FEATURES[a][1]
            root = F.sqrt(F.greatest(rest, F.lit(least**2))) if a == b else rest / F.col(f"root_{b}_{b}")
            out = out.withColumn(f"root_{a}_{b}", root)
    return out.select(*GROUP, *[f"mean_{a}" for a in NAMES], *[f"root_{a}_{b}" for a, b in pairs])


def with_group(rows: DataFrame, groups: DataFrame, by: list[str] = GROUP) -> DataFrame:
    """``rows`` with the columns of their group; null languages and sources match."""
    named = groups.withColumnsRenamed({g: f"group_{g}" for g in by})
    same = [F.col(g).eqNullSafe(F.col(f"group_{g}")) for g in by]
    return rows.join(named, same, "left").drop(*[f"group_{g}" for g in by])


def group_of(level: int) -> Column:
    """The group of a row's language and source at one level."""
    lang = F.when(F.lit(level < 2), F.col("lang"))
    source = F.when(F.lit(level < 1), F.col("source"))
    return F.struct(F.lit(level).alias("level"), lang.alias("lang"), source.alias("source"))


def judging_groups(passed: DataFrame) -> DataFrame:
    """Per language and source: the group that judges it, and those it is part of.

    A source with too few documents in a language is judged by the whole
    language, and a language with too few by all documents. Only groups that
    judge a source are listed in ``part_of``.
    """
    sizes = passed.groupBy("lang", "source").agg(F.count("*").alias("n"))
    sizes = staged(sizes, "group-sizes")
    languages = sizes.groupBy("lang").agg(F.sum("n").alias("lang_n"), F.min("n").alias("least_n"))
    languages = staged(languages, "language-sizes")
    any_small = not languages.where(F.col("lang_n") < LEAST_DOCS).isEmpty()
    own, whole = F.col("n") >= LEAST_DOCS, F.col("lang_n") >= LEAST_DOCS
    part_of = F.array(
        F.when(own, group_of(0)),
        F.when(whole & (F.col("least_n") < LEAST_DOCS), group_of(1)),
        F.when(F.lit(any_small), group_of(2)),
    )
    judge = F.when(own, group_of(0)).when(whole, group_of(1)).otherwise(group_of(2))
    found = with_group(sizes, languages, ["lang"])
    return found.select("lang", "source", judge.alias("judge"), F.array_compact(part_of).alias("part_of"))


def distances(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance in their group."""
    out = with_group(rows, estimate)
    for i, a in enumerate(NAMES):
        rest = F.col(a) - F.col(f"mean_{a}")
        for b in NAMES[:i]:
            rest = rest - F.col(f"root_{a}_{b}") * F.col(f"part_{b}")
        out = out.withColumn(f"part_{a}", rest / F.col(f"root_{a}_{a}"))
    total = sum((F.col(f"part_{a}") ** 2 for a in NAMES[1:]), F.col(f"part_{NAMES[0]}") ** 2)
    return out.select(*rows.columns, total.alias("distance"))


def nearest(rows: DataFrame) -> DataFrame:
    """The rows of each group's core: those with the least ``distance``."""
    limits = rows.groupBy(*GROUP).agg(F.percentile_approx("distance", CORE).alias("limit"))
    return with_group(rows, limits).where("distance <= limit")


def core_estimate(rows: DataFrame) -> DataFrame:
    """Location and scatter of each group's most compact part.

    This is the minimum covariance determinant by concentration steps: start
    with the documents nearest to the medians, then repeatedly estimate, and
    keep the nearest part. No step can enlarge the determinant.
    """
    middle = rows.groupBy(*GROUP).agg(*[F.percentile_approx(a, 0.5).alias(f"median_{a}") for a in NAMES])
    apart = [((F.col(a) - F.col(f"median_{a}")) / FEATURES[a][1]) ** 2 for a in NAMES]
    start = with_group(rows, middle).select(*rows.columns, sum(apart[1:], apart[0]).alias("distance"))
    estimate = staged(moments(nearest(start)), "scatter")
    for _ in range(STEPS):
        estimate = staged(moments(nearest(distances(rows, estimate))), "scatter")
    return estimate


def judge_quality(docs: DataFrame, *also: str) -> DataFrame:
    """Which documents pass the base rules and lie near others of their kind.

    Returns one row per row of ``docs``: doc_id, n_words, word_chars,
    n_symbols, n_dup_lines, n_repeat_words, base_failed, distance and kept,
    then the columns ``also`` of that row.
    Documents that pass the base rules are compared within their language and
    source by length, word length, symbols and repeated lines; ``distance`` is
    in robust standard deviations, and null for the others. A group of fewer
    than 20 such documents is compared with its whole language, and if that
    has fewer than 20 too, with all documents.

    A null or empty text has no words and fails. A null language or source is
    a group of its own. Repeated rows count each. Other columns are ignored;
    an empty table gives an empty result.
    """
    figures = staged(text_statistics(docs, *also), "text-statistics")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = figures.withColumn("base_failed", failed)
    features = {a: F.when(~F.col("base_failed"), F.expr(x)) for a, (x, _) in FEATURES.items()}
    judged = judged.withColumns(features)
    passed = judged.where("not base_failed").select("lang", "source", *NAMES)
    groups = staged(judging_groups(passed), "judging-groups")
    members = with_group(passed, groups, ["lang", "source"]).select(F.explode("part_of").alias("group"), *NAMES)
    estimate = core_estimate(staged(members.select("group.*", *NAMES), "group-members"))
    placed = with_group(judged, groups, ["lang", "source"]).drop("lang", "source", "part_of").select("*", "judge.*")
    far = F.sqrt(F.col("distance") / CONSISTENCY)
    return distances(placed, estimate).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        far.alias("distance"),
        (~F.col("base_failed") & F.coalesce(far <= FARTHEST, F.lit(False))).alias("kept"),
        *also,
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, all columns unchanged.

    Every row has its own verdict, also where ids are null or shared.
    """
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    return judge_quality(docs.select("doc_id", "text", "lang", "source", row), "row").where("kept").select("row.*")
