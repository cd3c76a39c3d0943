"""Tests for settings and the stored queries they can override."""

import re
from datetime import date

import pytest

from tests.support import assert_rows_equal, write_files
from thriftwatt.errors import SettingError
from thriftwatt.jobs import reports
from thriftwatt.stored_queries import get_result_view_names

# Synthetic values that would break or alter the SQL if interpolated directly.
INJECTION_VALUES = [
    "Côte-d'Aubrève",
    "x' OR 'a'='a",
    "${CATEGORIE}",
    "${env:HOME}",
    ":categorie",
    "\\",
    "{0}",
    "",
]

CONSUMPTION = """date_fin;week;Code zone;Segment client;conso_lissee_tr_ref;conso_lissee_tn_ref
2023-01-15;2;7;Entreprises;1;2
2023-01-08;1;8;Entreprises;1;2
2023-01-08;1;8;Entreprises;1;2
2023-01-22;3;7;Entreprises;2;2
"""


def test_unknown_query_key_fails_before_reading_files(spark):
    with pytest.raises(SettingError, match="unknown query key 'sql.nope'"):
        reports.run_named_reports(
            spark, "/no/such/folder", ["sql.entreprises.ref", "sql.nope"]
        )


def test_keys_with_colliding_view_names_are_rejected():
    with pytest.raises(SettingError, match="share a view"):
        get_result_view_names(["sql.a.b", "sql.A_b"])


def test_reports_publish_full_results_and_return_earliest_rows(spark, tmp_path, log):
    input_dir = write_files(tmp_path, {"1.csv": CONSUMPTION})
    report = reports.run_named_reports(spark, input_dir, n_earliest=2)
    earliest = date(2023, 1, 8), 1, "Entreprises", 1.0, 2.0
    assert_rows_equal(
        report,
        [
            (
                "sql.entreprises.ref",
                "result_sql_entreprises_ref",
                row_number,
                *earliest,
                3,
            )
            for row_number in (1, 2)
        ],
    )
    assert spark.table("result_sql_entreprises_ref").count() == 3
    assert "result_sql_residentiels_ref holds 0 rows" in log.text
