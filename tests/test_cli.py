"""The command line runs a job and reports validation with an exit status."""

from __future__ import annotations

from shoplens.__main__ import find_job, main


def test_validation_exit_status(spark, sf_small, capsys):
    assert main(["validate_cleaned_layer", sf_small]) == 0
    out = capsys.readouterr().out
    assert "18/18 checks passed" in out


def test_jobs_are_found_by_name():
    assert find_job("build_transaction_master").__name__ == "build_transaction_master"
    assert find_job("rfm_rule_segments").__name__ == "rfm_rule_segments"
