import re
from pathlib import Path

from tabwarden import cli

README = (Path(__file__).resolve().parents[1] / "README.md").read_text(encoding="utf-8")


def extract_readme_example(language):
    return re.search(f"```{language}\n(.*?)```", README, re.DOTALL).group(1)


def test_every_job_is_listed():
    assert [
        job for job in cli.discover_jobs().values() if f"`{job.__name__}`" not in README
    ] == []


def test_python_example_runs(spark, small_dir):
    exec(extract_readme_example("python"), {"spark": spark, "data_dir": small_dir})


def test_example_suite_runs_on_csv_without_key_column(spark, tmp_path):
    lines = [
        f"{i % 50},{'ab'[i % 2]},{'gone' if i % 50 < 20 else 'here'}"
        for i in range(200)
    ]
    csv_text = "\n".join(["Years Active,Plan,State", "NA,,here", *lines])
    (tmp_path / "clients.csv").write_text(csv_text)
    (tmp_path / "suite.json").write_text(extract_readme_example("json"))
    dir_args = ["--data-dir", str(tmp_path), "--output-dir", f"{tmp_path}/out"]
    assert (
        cli.main(["run-ci-gate", *dir_args, "--suite", f"{tmp_path}/suite.json"])
        == cli.SUCCESS
    )
    assert (tmp_path / "out/metrics.json").exists()
