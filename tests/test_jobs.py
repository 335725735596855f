"""Composed jobs over files: their main results and side tables."""

from __future__ import annotations

from textlinks.__main__ import main
from textlinks.plans import jobs
from textlinks.sources import crawl

# Made-up pages and places.
PAGE = "WARC/1.0\r\nWARC-Type: conversion\r\nWARC-Target-URI: http://{host}/\r\n\r\n{body}\r\n\r\n"


def test_whole_job_from_files(spark, tmp_path):
    pages = [("a.au", "Alba and Brel"), ("b.au", "Brel, Corm."), ("c.com", "Alba Corm")]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "part.wet").write_text("".join(PAGE.format(host=h, body=b) for h, b in pages), newline="")
    (tmp_path / "places.csv").write_text("Alba,1,2\nBrel,1,2\nCorm,1,2\n")
    out = str(tmp_path / "out")
    row, run, _ = jobs.crawl_files_to_separation(spark, str(tmp_path / "places.csv"), str(tmp_path / "crawl"), out, "Alba", "Corm")
    assert {(r["src"], r["dst"], r["weight"]) for r in run.edges.collect()} == {("alba", "brel", 2), ("brel", "corm", 2)}
    answer = row.first()
    assert (answer["records"], answer["passing"], answer["hops"], answer["separation"]) == (4, 2, 2, 1)
    assert tuple(spark.read.parquet(f"{out}/counts").first()) == (4, 2)
    assert spark.read.parquet(f"{out}/trace").count() >= 2


def test_command_line(spark, tmp_path, capsys):
    (tmp_path / "part.wet").write_text(PAGE.format(host="a.au", body="Alba and Brel"), newline="")
    (tmp_path / "places.csv").write_text("Alba,1,2\nBrel,1,2\n")
    main(["local", str(tmp_path / "places.csv"), str(tmp_path / "part.wet"), "Alba", "Brel", str(tmp_path / "out")])
    assert "true" in capsys.readouterr().out
    assert spark.read.text(str(tmp_path / "out" / "adjacency")).first()[0] == "alba brel"


def test_file_paths_are_relative_and_decoded(spark, tmp_path):
    folder = tmp_path / "in put"
    names = ["a b/f%20 1.wet", "a b/x+y.wet", "é.wet"]
    for name in names:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(name)
    got = {r["path"]: r["text"] for r in crawl.read_text_files(spark, str(folder)).collect()}
    assert got == {name: name for name in names}
