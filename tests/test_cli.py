"""The command line lists jobs and runs one over a data root."""

import inspect

from saltmarsh.__main__ import jobs, main


def test_runs_a_job(spark, sf001, capsys, tmp_path):
    assert main(["region_revenue_job", sf001, "--output", str(tmp_path / "out"), "--show", "3"]) == 0
    assert "total_revenue" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


def test_event_log_jobs_read_a_log_folder(spark, capsys, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    # A made-up event log of one application with two finished tasks.
    (folder / "local-1700000000000").write_text(
        '{"Event":"SparkListenerApplicationStart","App Name":"demo","Timestamp":1}\n'
        '{"Event":"SparkListenerTaskEnd","Stage ID":0,"Stage Attempt ID":0,"Task Info":{"Task ID":1,"Failed":false},'
        '"Task Metrics":{"Executor Run Time":5}}\n'
        '{"Event":"SparkListenerTaskEnd","Stage ID":0,"Stage Attempt ID":0,"Task Info":{"Task ID":2,"Failed":false},'
        '"Task Metrics":{"Executor Run Time":7}}\n'
    )
    assert main(["run_log_summary", str(folder), "--event-logs", "--output", str(tmp_path / "out")]) == 0
    out = capsys.readouterr().out
    assert "local-1700000000000" in out and "12" in out
