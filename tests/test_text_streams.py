"""Jobs on folders of text files number lines as they arrive, over restarts."""

from __future__ import annotations

import os

from rillet.plans import views, words
from rillet.streaming import loads, running
from rillet.streaming.sinks import run_to_end
from rillet.streaming.text import line_query
from test_carried_state import rows, scratch


def write_files(folder, lines, files):
    """Consecutive stretches of lines, named against their order in time."""
    os.makedirs(folder, exist_ok=True)
    size = -(-len(lines) // len(files))
    for k, n in enumerate(files):
        path = f"{folder}/{chr(ord('z') - n)}.txt"
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.writelines(line + "\n" for line in lines[k * size : (k + 1) * size])
        os.utime(path, (1_000_000 + n, 1_000_000 + n))


def texts(spark, root, table):
    """The lines that a text file can hold, in order."""
    found = spark.read.parquet(f"{root}/{table}.parquet").orderBy("line_no").collect()
    return [r.line for r in found if r.line is not None and not set(r.line) & set("\r\n")]


def test_running_word_counts_of_text_files(spark, small_root):
    d, lines = scratch(), texts(spark, small_root, "word_lines")
    half = len(lines) // 2
    count = lambda batch, n, out: running.run_batch(batch, n, out, words.running_counts)
    for part, files in ((lines[:half], (0, 1, 2)), (lines[half:], (3, 4))):
        write_files(f"{d}/in", part, files)
        run_to_end(line_query(spark, f"{d}/in", f"{d}/out", f"{d}/checkpoint", count, available_now=True), 300)
    numbered = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    assert rows(running.read_results(spark, f"{d}/out")) == rows(words.running_counts(numbered))


def test_views_of_text_files_split_over_tasks(spark, small_root):
    d, lines = scratch(), texts(spark, small_root, "view_lines")
    write_files(f"{d}/in", lines, (0, 1))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        run_to_end(line_query(spark, f"{d}/in", f"{d}/out", f"{d}/checkpoint", loads.load_views, max_files=1, available_now=True), 300)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    numbered = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    assert rows(loads.read_views(spark, f"{d}/out")) == rows(views.unique_views(views.parse_view_lines(numbered)))
