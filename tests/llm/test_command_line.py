from tabwarden import cli
from tabwarden.llm import jobs


def test_cli_discovers_all_jobs_and_writes_result(spark, small_dir, tmp_path):
    assert len(cli.discover_jobs([jobs])) == 10
    options = [
        "--data-dir",
        small_dir,
        "--capacity",
        "64",
        "--result-path",
        f"{tmp_path}/pieces",
    ]
    assert cli.main(["pack-sequences", *options], [jobs]) == cli.SUCCESS
    assert (
        spark.read.parquet(f"{tmp_path}/pieces").selectExpr("max(length)").first()[0]
        == 64
    )
