"""Loading response files into a staging folder: schema log, record of files, late files."""

from __future__ import annotations

import json

from meshkpi.operators.summary import run_summary
from meshkpi.sources import staging as SG

from builders import worked_example

DAY = "year=2024/month=01/day=05"


def _land(root, slot: str, name: str, *runs: str, blank: bool = False) -> None:
    """Write a response file with made-up runs."""
    hour, minute = slot.split(":")
    folder = root / DAY / f"hour={hour}" / f"minute={minute}"
    folder.mkdir(parents=True, exist_ok=True)
    lines = [json.dumps(dict(worked_example(), id=run, createdAt=f"2024-01-05T{hour}:{minute}:00Z")) for run in runs]
    (folder / name).write_text("\n \n" if blank else "\n".join(lines) + "\n")


def _ids(spark, path: str) -> list[str]:
    return sorted(r.id for r in SG.read_staging(spark, path).collect())


def _fails(*args, **kwargs):
    raise AssertionError("this step should not be needed")


def test_reading_staging_opens_no_file_for_its_schema(spark, tmp_path):
    path, slot = str(tmp_path / "staged"), "'2024' AS year, '01' AS month, '05' AS day, '10' AS hour, '00' AS minute, 'f' AS filename"
    SG.append_staging(spark.sql(f"SELECT 'a' AS id, {slot}"), path)
    SG.append_staging(spark.sql(f"SELECT 'b' AS id, named_struct('x', 1) AS extra, {slot}"), path)
    SG.append_staging(spark.sql(f"SELECT 'c' AS id, named_struct('x', 2, 'y', 3) AS extra, {slot}"), path)
    SG.append_staging(spark.sql(f"SELECT 'd' AS id, {slot}"), path)
    assert spark.read.text(f"{path}/_schemas").count() == 3
    # Broken data files show that none of them is opened.
    for file in (tmp_path / "staged").rglob("*.parquet"):
        kept = file.read_bytes()
        file.write_bytes(b"broken for this test")
        (file.parent / f".{file.name}.crc").unlink(missing_ok=True)
        columns = SG.read_staging(spark, path).columns
        file.write_bytes(kept)
    assert columns[-1] == "extra" and "topology" in columns
    got = SG.read_staging(spark, path).select("id", "extra.x", "extra.y").collect()
    assert sorted(map(tuple, got)) == [("a", None, None), ("b", 1, None), ("c", 2, 3), ("d", None, None)]


def test_a_folder_without_a_log_gets_one(spark, tmp_path):
    path, slot = str(tmp_path / "staged"), "'2024' AS year, '01' AS month, '05' AS day, '10' AS hour, '00' AS minute, 'f' AS filename"
    spark.sql(f"SELECT 'a' AS id, 7 AS old, {slot}").write.partitionBy("year", "month", "day", "hour", "minute").parquet(path)
    assert SG.logged_schema(spark, path) is None
    assert SG.read_staging(spark, path).first().old == 7
    SG.append_staging(spark.sql(f"SELECT 'b' AS id, {slot}"), path)
    assert "old" in SG.logged_schema(spark, path).names
    assert {r.id: r.old for r in SG.read_staging(spark, path).collect()} == {"a": 7, "b": None}
