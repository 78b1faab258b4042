"""Point jobs against the plain-Python rules, and the pair-file round trip."""

from collections import Counter

from tests import brute
from weft.plans import points


def test_classify_and_estimates(spark, tables):
    rows = brute.rows(tables, "point_lines")
    valid = [(r["seq"],) + brute.point_line(r["line"]) for r in rows if brute.point_line(r["line"])]
    got = Counter((r.seq, r.x, r.y, r.inside) for r in points.classify_points(spark, tables).collect())
    assert got == Counter((s, x, y, x * x + y * y < 1) for s, x, y in valid)
    inside = sum(1 for _, x, y in valid if x * x + y * y <= 1)
    r = points.in_circle_ratio_inclusive(spark, tables).first()
    assert (r.inside, r.total, r.estimate) == (inside, len(valid), 4 * inside / len(valid) if valid else None)


def test_pi_job_quarantine(spark, odd, tmp_path):
    out = str(tmp_path / "pi")
    points.pi_estimate_job(spark, odd, out_dir=out).collect()
    rejected = Counter((r.seq, r.line) for r in spark.read.parquet(out + "/lines/accepted=false").collect())
    rows = brute.rows(odd, "point_lines")
    assert rejected == Counter((r["seq"], r["line"]) for r in rows if not brute.point_line(r["line"]))


def test_sequence_file_round_trip(spark, odd, tmp_path):
    back = points.write_sequence_file(spark, odd, out_dir=str(tmp_path / "seq"))
    rows = brute.rows(odd, "point_lines")
    assert Counter((r.key, r.value) for r in back.collect()) == Counter((r["seq"], r["line"]) for r in rows)


def test_accuracy_settles_from_source_to_source(spark, tmp_path):
    # Made-up point files: the first source has a rejected line only, the last one two files.
    files = {"h0/a.txt": "x;1\n", "h1/a.txt": "0.5;0.5\n1;0\n", "source=h2/a.txt": "0;0\n0.1 0.2\n", "source=h2/b.txt": "0.1;0.2;9\n"}
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text)
    out = str(tmp_path / "out")
    got = [tuple(r) for r in points.pi_accuracy_report(spark, str(tmp_path / "in"), out).orderBy("source").collect()]
    assert got == [("h0", 0, 0, None, None), ("h1", 1, 2, 2.0, 4 * (0.25 / 2) ** 0.5),
                   ("h2", 3, 4, 3.0, 4 * (0.75 * 0.25 / 4) ** 0.5)]
    assert spark.read.parquet(f"{out}/lines/accepted=false").count() == 2
