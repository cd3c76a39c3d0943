"""Tests for the command-line interface."""

import os
import subprocess
import sys
from pathlib import Path

import pyspark
import pytest

from tests.support import assert_rows_equal, write_files
from thriftwatt.cli import main
from thriftwatt.plans import get_query_catalogue
from thriftwatt.sources.tables import read_table

ROOT = Path(__file__).parents[1]
EXAMPLE_SETTINGS = str(ROOT / "examples" / "study.properties")
SEGMENT_HEADER = "date_fin;week;Segment client;conso_lissee_tr_ref;conso_lissee_tn_ref"
FILES = {
    "segments/1.csv": f"{SEGMENT_HEADER}\n2023-01-08;1;Entreprises;1;2",
    "regional/1.csv": "region;Code zone;annee;week;categorie;valeur\nVal d'Or;1;2023;1;Entreprises;12,5",
    "weather/1.csv": "Date,region (name),Température (°C)\n2023-01-04,Val d'Or,3.25",
}

pytestmark = pytest.mark.usefixtures("spark", "log")


def test_lists_and_describes_queries(capsys):
    assert main(["list"]) == 0
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_query_catalogue())
    assert main(["describe", "cold_spells"]) == 0
    assert "min_days=3" in capsys.readouterr().out


def test_query_accepts_options_and_writes_full_result(spark, small_tables, tmp_path):
    output_dir = str(tmp_path / "top")
    assert (
        main(
            [
                "query",
                "top_saving_zones",
                small_tables,
                "--option",
                "n_zones=2",
                "--write",
                output_dir,
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_dir),
        get_query_catalogue()["top_saving_zones"](spark, small_tables, n_zones=2),
    )


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("load segments {0}/segments", "|Entreprises"),
        ("load any {0}/regional", "|12.5"),
        ("reports {0}/segments sql.entreprises.ref", "|result_sql_entreprises_ref"),
        ("reports {0}/segments sql.large_savings --settings {1}", "|query_key"),
        ("ask {0}/segments sql.large_savings --settings {1}", "|saved"),
        ("release {0}/segments {0}/weather {2} {0}/released", "|is_sober"),
        ("parity {0}/segments", "|result_api_entreprises"),
        ("merge {0}/regional {0}/merged", "|12.5"),
        ("stream weather-files {0}/weather {0}/streamed", "|3.25"),
    ],
)
def test_file_based_jobs_print_expected_output(
    tmp_path, empty_tables, capsys, command, printed
):
    data_dir = write_files(tmp_path, FILES)
    assert (
        main(
            [
                arg.format(data_dir, EXAMPLE_SETTINGS, empty_tables)
                for arg in command.split()
            ]
        )
        == 0
    )
    assert printed in capsys.readouterr().out


def test_regional_job_reads_settings_from_file_and_arguments(tmp_path, capsys):
    data_dir = write_files(tmp_path, FILES)
    override_args = [
        "--set",
        f"conso.url={data_dir}/regional",
        "--set",
        f"meteo.url={data_dir}/weather",
    ]
    assert (
        main(
            [
                "regional",
                "--settings",
                EXAMPLE_SETTINGS,
                *override_args,
                "--region",
                "Val d'Or",
            ]
        )
        == 0
    )
    assert "|12.5  |3.25" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "inbox", "query"),
    [
        ("national-totals", "segment_weeks", "national_weekly_sobriety"),
    ],
)
def test_stream_processes_available_input_and_terminates(
    spark, small_tables, tmp_path, job, inbox, query
):
    for table in (inbox, "weather_obs"):
        read_table(spark, small_tables, table).write.parquet(str(tmp_path / table))
    path_args = [
        f"{tmp_path}/{inbox}",
        f"{tmp_path}/job",
        "--weather-inbox",
        f"{tmp_path}/weather_obs",
    ]
    assert main(["stream", job, *path_args, "--write", f"{tmp_path}/result"]) == 0
    batch_df = get_query_catalogue()[query](spark, small_tables).drop("is_sober")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result").select(batch_df.columns), batch_df
    )


def test_lists_superseded_and_current_directories(small_tables, tmp_path, capsys):
    for _ in range(2):
        main(
            [
                "query",
                "approx_sober_zone_counts",
                small_tables,
                "--option",
                f"output_dir={tmp_path}",
            ]
        )
    assert main(["unused", str(tmp_path)]) == 0
    stdout = capsys.readouterr().out
    assert (
        f"{tmp_path}/data/00000001-" in stdout
        and f"{tmp_path}/data/00000002-" not in stdout
    )
    assert main(["current", str(tmp_path)]) == 0
    stdout = capsys.readouterr().out
    assert (
        f"{tmp_path}/data/00000002-" in stdout
        and f"{tmp_path}/data/00000001-" not in stdout
    )


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("query cold_spells /nowhere", "cannot be read from /nowhere"),
        ("query cold_spells /nowhere --option colour=red", "has no option 'colour'"),
        ("query cold_spells /nowhere --option min_days=few", "must be of type int"),
        (
            "query sobriety_by_temperature_band {0} --option width=0",
            "width must be above zero",
        ),
        ("query cold_spells {0} --write {0}", "exists already"),
        ("regional", "meteo.url is missing"),
    ],
)
def test_user_errors_log_message_and_return_exit_code_one(
    empty_tables, log, command, message
):
    assert main([arg.format(empty_tables) for arg in command.split()]) == 1
    assert message in log.text


def test_spark_submit_conf_overrides_session_defaults(tmp_path):
    script = "from thriftwatt.session import build_session\nprint(build_session().conf.getAll)"
    write_files(tmp_path, {"job.py": script})
    spark_submit = [
        Path(pyspark.__file__).parent / "bin" / "spark-submit",
        "--master",
        "local[1]",
    ]
    env = os.environ | {"PYSPARK_PYTHON": sys.executable, "PYTHONPATH": str(ROOT)}
    command = [
        *spark_submit,
        "--conf",
        "spark.sql.session.timeZone=Asia/Tokyo",
        "job.py",
    ]
    stdout = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=120
    ).stdout
    assert (
        "'spark.sql.session.timeZone': 'Asia/Tokyo'" in stdout
        and "'spark.ui.enabled': 'false'" in stdout
    )
