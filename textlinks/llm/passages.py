"""Repeated word passages, found through a count-min prefilter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlinks.functions.staging import staged
from textlinks.llm.repeats import Unit, repeated_runs, span, spans_by_hash, without_spans

WINDOW = Unit(words=True, window=50, gram=25)


def repeated_spans(docs: DataFrame, unit: Unit = WINDOW) -> DataFrame:
    """Word spans (doc_id, low, high) that also occur in a document of smaller id."""
    runs = staged(repeated_runs(docs, unit, hashes=True), "runs")
    same = ["anchor", "content"]
    first = staged(runs.groupBy(*same).agg(F.min("doc_id").alias("first_doc")), "first-runs")
    shared = first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    later = runs.drop("windows").join(first, same).where("doc_id > first_doc").select(*span(unit.window))
    # Runs of a first document repeat where another run shares some windows.
    open_runs = staged(first.join(staged(shared, "shared-anchors"), "anchor"), "open-runs")
    own = staged(runs.join(open_runs, same).where("doc_id = first_doc").select("doc_id", "start", "anchor", "windows"), "open-windows")
    return later.unionByName(spans_by_hash(own, ["doc_id"], unit.window))


def drop_repeated_passages(docs: DataFrame, unit: Unit = WINDOW) -> DataFrame:
    """Texts without the passages of 50 words that an earlier document has.

    A word goes if a window of 50 words that covers it also starts in a
    document with a smaller doc_id. Windows are judged on the input. Returns
    doc_id, n_units (words), n_removed, n_spans, kept (the words left, joined
    by one space, as UTF-8) and kept_sha256, one row per row of ``docs``.

    A null text has no words. Rows that repeat a doc_id are one document and
    do not remove from each other. A null doc_id neither removes nor loses
    words. Other columns are ignored; an empty table gives an empty result.
    """
    return without_spans(docs, repeated_spans(docs.where("doc_id is not null"), unit), unit)
