"""Stream jobs equal the batch answers and resume from their checkpoints."""

import os

import pyarrow.parquet as pq

from weft.plans import points as batch
from weft.streaming import jobs
from weft.streaming import points as streams


def _split_table(src: str, dst: str, parts: int) -> None:
    """Copy point_lines into ``parts`` files so that a stream sees several batches."""
    os.makedirs(dst, exist_ok=True)
    table = pq.read_table(f"{src}/point_lines.parquet")
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{dst}/part-{i:03d}.parquet")


def test_stream_equals_batch_and_resumes(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    folder = str(tmp_path / "tables")
    _split_table(odd, landing, 4)
    os.makedirs(folder)
    os.symlink(landing, f"{folder}/point_lines.parquet")
    out = str(tmp_path / "run")
    first = jobs.stream_running_ratio(spark, folder, out_dir=out, max_files=1).collect()
    expected = batch.in_circle_ratio(spark, odd).collect()
    assert [tuple(r) for r in first] == [tuple(r) for r in expected]
    again = jobs.stream_running_ratio(spark, folder, out_dir=out, max_files=1).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in expected]
    counts = {r.inside: r.n for r in jobs.stream_running_counts(spark, folder, out_dir=str(tmp_path / "c"), max_files=2).collect()}
    assert counts.get(True, 0) == expected[0].inside and sum(counts.values()) == expected[0].total
    per_batch = jobs.stream_batch_counts(spark, folder, out_dir=str(tmp_path / "b"), max_files=1).collect()
    assert len({r.batch_id for r in per_batch}) == 4 and sum(r.n for r in per_batch) == expected[0].total
    pts = jobs.stream_points(spark, folder, out_dir=str(tmp_path / "p"), max_files=2)
    assert pts.count() == expected[0].total


def test_windowed_ratio_matches_batch(spark, odd, tmp_path):
    from pyspark.sql import functions as F
    got = {r.window_start: (r.inside, r.total) for r in jobs.stream_windowed_ratio(
        spark, odd, out_dir=str(tmp_path / "w"), length="1 minute", slide="30 seconds").collect()}
    rows = batch.read_points(spark, odd)
    flags = rows.select("arrived", (F.col("x") * F.col("x") + F.col("y") * F.col("y") < 1).alias("inside"))
    win = flags.groupBy(F.window("arrived", "1 minute", "30 seconds").alias("w")).agg(
        F.count_if("inside").alias("i"), F.count(F.lit(1)).alias("n"))
    assert got == {r.w.start: (r.i, r.n) for r in win.collect()}


def test_batches_write_the_windows_they_change(spark, tmp_path):
    from datetime import datetime
    landing, out = tmp_path / "tables" / "point_lines.parquet", str(tmp_path / "w")
    landing.mkdir(parents=True)
    minute = lambda m, s=0: datetime(2026, 1, 1, 12, m, s)
    batches = [[(1, minute(0), "0 0"), (2, minute(1), "1 1")], [(3, minute(2), "0 0")], [(4, minute(0, 30), "1 1")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "seq bigint, arrived timestamp, line string").coalesce(1).write.mode("append").parquet(str(landing))
        found = jobs.stream_windowed_ratio(spark, str(tmp_path / "tables"), out_dir=out, length="1 minute", slide="1 minute")
    assert sorted((r.inside, r.total, r.estimate) for r in found.collect()) == [(0, 1, 0.0), (1, 1, 4.0), (1, 2, 2.0)]
    written = spark.read.parquet(f"{out}/windows").groupBy("batch_id").count().collect()
    assert {r.batch_id: r["count"] for r in written} == {0: 2, 1: 1, 2: 1}


def test_batch_ratios_add_up(spark, odd, tmp_path):
    landing = str(tmp_path / "tables" / "point_lines.parquet")
    _split_table(odd, landing, 3)
    found = jobs.stream_batch_ratio(spark, str(tmp_path / "tables"), out_dir=str(tmp_path / "b"), max_files=1).collect()
    whole = batch.in_circle_ratio(spark, odd).first()
    assert [r.batch_id for r in sorted(found)] == [0, 1, 2]
    assert (sum(r.inside for r in found), sum(r.total for r in found)) == (whole.inside, whole.total)
    assert all(r.estimate == 4 * r.inside / r.total for r in found)


def test_no_files_give_one_row(spark, tmp_path):
    (tmp_path / "point_lines.parquet").mkdir()
    assert [tuple(r) for r in jobs.stream_running_ratio(spark, str(tmp_path), out_dir=str(tmp_path / "o")).collect()] == [(0, 0, None)]


def test_stopped_run_goes_on_where_it_was(spark, odd, tmp_path):
    landing, parts, out = tmp_path / "tables" / "point_lines.parquet", tmp_path / "parts", tmp_path / "run"
    _split_table(odd, str(parts), 8)
    landing.mkdir(parents=True)
    files = sorted(parts.iterdir())
    for file in files[:5]:
        file.rename(landing / file.name)
    jobs.stream_run(spark, str(tmp_path / "tables"), str(out), trigger="0 seconds", max_files=1)
    snapshots = len(list((out / "snapshots").glob("batch_id=*")))
    assert snapshots == streams.KEPT_SNAPSHOTS
    # A file that was read loses its rows: counting it again would change the result.
    changed = landing / files[0].name
    pq.write_table(pq.read_table(changed).slice(0, 0), changed)
    for file in files[5:]:
        file.rename(landing / file.name)
    counts = {r.inside: r.n for r in jobs.stream_run(spark, str(tmp_path / "tables"), str(out), trigger="0 seconds").collect()}
    whole = batch.in_circle_ratio(spark, odd).first()
    assert counts == {True: whole.inside, False: whole.total - whole.inside}


def test_triggered_jobs_resume(spark, odd, tmp_path, capsys):
    landing = str(tmp_path / "landing")
    folder = str(tmp_path / "tables")
    _split_table(odd, landing, 3)
    os.makedirs(folder)
    os.symlink(landing, f"{folder}/point_lines.parquet")
    expected = batch.in_circle_ratio(spark, odd).first()
    out = str(tmp_path / "pi")
    for _ in range(2):
        got = jobs.stream_pi_job(spark, folder, out_dir=out, trigger="1 second", max_files=1).first()
        assert tuple(got) == tuple(expected)
    assert "estimate=" in capsys.readouterr().out
    counts = {r.inside: r.n for r in jobs.stream_run(spark, folder, out_dir=str(tmp_path / "run"),
                                                      trigger="1 second", max_files=2).collect()}
    assert counts[True] == expected.inside and sum(counts.values()) == expected.total
