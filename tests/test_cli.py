"""The command line lists every (spark, folder) entry point."""

from ledgerloom.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    jobs = available_jobs()
    assert {"cost_report", "cost_report_backfill", "copy_run_status", "schema_drift"} <= set(jobs)
    assert main(["--list"]) == 0
    assert "cost_report" in capsys.readouterr().out
