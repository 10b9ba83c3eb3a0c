"""The command line lists every named job and runs one over a tables folder."""

from fleetscope.__main__ import main


def test_run_writes_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "fleet")
    assert main(["run", "fleet_summary", "--tables", sf0001, "--out", out, "--master", "local[*]"]) == 0
    assert spark.read.parquet(out).count() == 1


def test_unknown_job(capsys):
    assert main(["run", "no_such_job", "--tables", "."]) == 2
