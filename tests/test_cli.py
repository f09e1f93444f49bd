import json

import pytest

from mindgauge import cli
from tests.builders import write_tables


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def test_prints_query_result(spark, data_dir, capsys):
    cli.main(["extract_abilities", "--data", data_dir])
    assert "ab_name_first" in capsys.readouterr().out


def test_writes_result_using_custom_design(spark, data_dir, tmp_path, capsys):
    design_path = tmp_path / "design.json"
    design_path.write_text(json.dumps({"battery_projects": ["Battery A"]}))
    cli.main(
        [
            "completed_users",
            "--data",
            data_dir,
            "--out",
            f"{tmp_path}/out",
            "--design",
            str(design_path),
        ]
    )
    completed_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert completed_df.selectExpr("min(n_enrolments)").first()[0] == 1


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.available_queries()) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "name",
    [
        "single_occasion_study",
        "wide_score_table",
        "factor_structure_report",
        "unscreened_factor_report",
        "uploads_factor_report",
        "factor_scores",
        "map_similarity_report",
    ],
)
def test_jobs_run_on_empty_tables(spark, empty_dir, name):
    assert cli.available_queries()[name](spark, empty_dir).collect() == []
