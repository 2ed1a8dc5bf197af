import pytest

from tabwarden import cli
from tabwarden.sources.published import read_published


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_every_job_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0 and "--data-dir" in capsys.readouterr().out


def test_exit_code_reflects_gate_result(spark, learnable_dir, tmp_path):
    assert cli.main(["accept-dataset", "--data-dir", learnable_dir]) == cli.GATE_FAILED
    args = [
        "monitor-live-drift",
        "--data-dir",
        learnable_dir,
        "--report-path",
        str(tmp_path),
    ]
    assert cli.main(args) == cli.GATE_FAILED
    assert (tmp_path / "report.html").exists()
    assert cli.main([*args, "--max-drift-share", "0.9"]) == cli.SUCCESS


@pytest.mark.parametrize(
    "arguments",
    [
        ["remove-outliers-iqr", "--column", "shoe_size"],
        ["analyze-experiments", "--top-n", "0"],
    ],
)
def test_rejects_invalid_options(spark, awkward_dir, arguments):
    assert cli.main([*arguments, "--data-dir", awkward_dir]) == cli.REFUSED


def test_passes_options_to_job_and_writes_result(spark, awkward_dir, tmp_path):
    options = "--column age --edges 0 40 99 --labels young old".split()
    cli.main(
        [
            "bin-income",
            "--data-dir",
            awkward_dir,
            "--result-path",
            str(tmp_path),
            *options,
        ]
    )
    max_age_by_bin = read_published(spark, str(tmp_path)).groupBy("age_bin").max("age")
    assert dict(max_age_by_bin.collect()) == {"young": 39, "old": 63, None: None}
