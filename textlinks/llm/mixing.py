"""Mixing sources to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textlinks.functions.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0
# Documents settled together, and groups whose remainders meet in one group.
GROUP = 4096
FAN_IN = 64

OPEN = "doc_id long, source_no int, size long, copies double, fraction double, free boolean, draw long, part long"


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_COPIES) -> DataFrame:
    """Words each source gives to the mix: source, source_no, source_size, target.

    Sources in code point order (null last) take the weights in turn. They
    share ``share`` times all words by weight; no target passes ``most`` times
    its source's size, and what that frees is shared among the others. With
    sources ordered by the level at which they fill up, the common level per
    weight is the greatest that any suffix of them allows.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    ranked = totals.withColumn("source_no", F.row_number().over(by_name))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1)
    full = F.col("source_size") * most
    by_level = Window.orderBy(F.col("full") / F.col("weight"), "source_no")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(
        F.sum("full").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    heavy = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumns({"weight": weight, "full": full}).withColumn("level", left / heavy)
    return levels.select(
        "source",
        "source_no",
        "source_size",
        F.least("full", F.max("level").over(everything) * F.col("weight")).alias("target"),
    )


def settle(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the fractions of one group; at most one per source stays open.

    Two open documents of a source trade words until one fraction is 0 or 1.
    Which way they trade is drawn so that expected copies do not change, and
    the words of the pair stay the same.
    """
    rows = rows.sort_values(["source_no", "draw", "doc_id"], kind="stable", ignore_index=True)
    source, size = rows["source_no"].to_numpy(), rows["size"].to_numpy(np.float64)
    fraction = rows["fraction"].to_numpy(np.float64).copy()
    chance = np.random.default_rng(int(rows["part"].iloc[0]) + len(rows)).random(len(rows))
    held = -1
    for i in range(len(rows)):
        if fraction[i] in (0.0, 1.0):
            continue
        if held < 0 or source[held] != source[i]:
            held = i
            continue
        up = min((1 - fraction[held]) * size[held], fraction[i] * size[i])
        down = min(fraction[held] * size[held], (1 - fraction[i]) * size[i])
        move = up if chance[i] * (up + down) < down else -down
        for k, words in ((held, move), (i, -move)):
            fraction[k] += words / size[k]
            if min(fraction[k], 1 - fraction[k]) * size[k] < 1e-6:
                fraction[k] = round(fraction[k])
        held = next((k for k in (held, i) if fraction[k] not in (0.0, 1.0)), -1)
    return rows.assign(fraction=fraction)


def close(rows: pd.DataFrame) -> pd.DataFrame:
    """Settle the last group and round what is still open.

    The words that rounding adds or loses are made up with whole documents of
    the group, largest first.
    """
    rows = settle(rows)
    fraction, size = rows["fraction"].to_numpy().copy(), rows["size"].to_numpy()
    for own in rows.groupby("source_no").indices.values():
        due = fraction[own] @ size[own]
        fraction[own] = np.round(fraction[own])
        excess = fraction[own] @ size[own] - due
        for k in own[np.argsort(-size[own], kind="stable")]:
            step = size[k] if fraction[k] else -size[k]
            # A document whose copies are due exactly has no other rounding.
            if rows["free"][k] and abs(excess - step) < abs(excess):
                fraction[k], excess = 1 - fraction[k], excess - step
    return rows.assign(fraction=fraction)


def mix_sources(docs: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_COPIES) -> DataFrame:
    """How often each document enters a mix that meets its source's target.

    Returns doc_id, size (words), source_size, target, copies (0 up to
    ``most``, rounded up) and taken = copies * size, one row per row of
    ``docs``. Copies average target / source_size within a source. Fractions
    are first rounded inside groups of some thousand documents; the one open
    document per source and group moves up a tree of groups, so a source of
    any size is spread over many tasks, and misses its target by less than one
    document. Draws depend on doc_id alone, so reruns agree; rows with a null
    doc_id are drawn one by one.

    Null and empty texts have size 0 and are not taken. A null source is a
    source of its own, last in order. Repeated rows count each. Other columns
    are ignored; an empty table gives an empty result.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    draw = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()))
    sizes = staged(docs.select("doc_id", "source", words.alias("size"), draw.alias("draw")), "sizes")
    targets = staged(source_targets(sizes, weights, share, most), "targets")
    groups = -(-max(1, sizes.count()) // GROUP)
    named = targets.withColumnRenamed("source", "name")
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = (
        sizes.join(named, F.col("source").eqNullSafe(F.col("name")))
        .select("doc_id", "source_no", "size", F.floor(rate).cast("double").alias("copies"), (rate - F.floor(rate)).alias("fraction"), "draw")
        .withColumn("free", F.col("fraction") > 0)
        .withColumn("part", F.pmod("draw", F.lit(groups)))
    )
    is_open = "fraction > 0 and fraction < 1"
    settled = None
    while True:
        state = staged(state.groupBy("part").applyInPandas(close if groups == 1 else settle, OPEN), "settled")
        done = state if groups == 1 else state.where(f"not ({is_open})")
        settled = done if settled is None else settled.unionAll(done)
        if groups == 1:
            break
        groups = -(-groups // FAN_IN)
        state = state.where(is_open).withColumn("part", F.floor(F.col("part") / FAN_IN))
    copies = (F.col("copies") + F.col("fraction")).cast("long")
    return settled.join(targets, "source_no").select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def repeat_to_mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` says, columns unchanged.

    Rows are mixed under keys of their own, so each is drawn by itself where
    ids are null, or shared by several rows.
    """
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    # Keys depend on how the rows are split, so they are fixed once.
    keyed = staged(docs.select(F.monotonically_increasing_id().alias("key"), row), "keyed-documents")
    copies = mix_sources(keyed.select(F.col("key").alias("doc_id"), "row.text", "row.source"), **options)
    copies = copies.where("copies > 0").select(F.col("doc_id").alias("key"), F.sequence(F.lit(1), F.col("copies")).alias("each"))
    return keyed.join(copies, "key").select("row", F.explode("each")).select("row.*")
