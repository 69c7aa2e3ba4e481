import pytest

from tests.support import collect_rows, write_tables
from tillbook.cli import main
from tillbook.jobs import JOBS


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS) and all(
        line.endswith(".") for line in lines
    )


def test_run_publishes_report_with_parameter_overrides(spark, worked, tmp_path):
    overrides = [
        "--set=min_total=2499.996",
        "--set=territory_like=%west",
        '--set=rules={"country_from": "code"}',
    ]
    main(
        [
            "run",
            "active_regional_customers",
            "--input",
            worked,
            "--output",
            str(tmp_path),
            *overrides,
        ]
    )
    published_df = spark.read.parquet(str(tmp_path / "active_regional_customers"))
    assert sorted(collect_rows(published_df, "customer_id", "country")) == [
        (1, "US"),
        (5, "US"),
    ]


def test_run_passes_output_dir_to_job_that_writes_its_own_output(
    spark, worked, tmp_path, capsys
):
    overrides = ["--set", 'reports=["monthly_sales"]']
    main(
        [
            "run",
            "report_suite_publish",
            "--input",
            worked,
            "--output",
            str(tmp_path),
            *overrides,
        ]
    )
    assert "5485.000" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "monthly_sales")).count() == 9


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["weather"], "there is no job"),
        (["monthly_sales", "--set", "colour=red"], "colour"),
        (["monthly_sales", "--set", "country_code"], "NAME=VALUE"),
        (["lapse_risk_model", "--set", "cutoff=soon"], "cutoff"),
    ],
)
def test_invalid_arguments_are_rejected_before_job_runs(capsys, arguments, complaint):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments, "--input", "nowhere"])
    assert complaint in capsys.readouterr().err


def test_invalid_input_exits_with_validation_errors(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "run",
                "report_suite_publish",
                "--input",
                write_tables(tmp_path, individuals=[(None, 1)]),
            ]
        )
    assert "individuals.customer_id is null" in capsys.readouterr().err
