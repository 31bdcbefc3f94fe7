"""The command-line runner finds every job and runs one."""

from fleetlens import cli


def test_lists_jobs_that_run_from_a_directory():
    jobs = cli.available_jobs()
    assert {"fleet_wait_pressure", "daily_health_report", "stream_alerts", "row_archival"} <= set(jobs)
    assert "lines_of" not in jobs and "append_wait_history" not in jobs


def test_runs_a_job_and_prints_it(spark, data_root, capsys):
    assert cli.main(["service_uptime", f"{data_root}/sf0.001", "--show", "--as-of", "2026-12-31 00:00:00"]) == 0
    assert "engine" in capsys.readouterr().out
