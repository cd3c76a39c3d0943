"""Tests for ingesting source files. The malformed lines are synthetic."""

import csv
import gzip
import io
import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_rows_equal,
    configured,
    make_df,
    write_files,
    write_tables,
)
from thriftwatt.errors import SettingError, SourceError
from thriftwatt.functions.parsing import decimal_number, integer, plain_text
from thriftwatt.jobs import loading
from thriftwatt.limits import ROWS_PER_TASK_KEY
from thriftwatt.plans.files import load_inferred_files
from thriftwatt.sources.archive import restore_files
from thriftwatt.sources.deliveries import Deliveries, Field, FileReader, list_files
from thriftwatt.sources.headers import DIRECT_SCHEMES_KEY, find_headers
from thriftwatt.sources.inference import MAX_INFERRED_COLUMNS_KEY
from thriftwatt.sources.inspection import FileValidator

FIELDS = (
    Field("n", "n", integer),
    Field("label", "the label", plain_text),
    Field("x", "x", decimal_number),
)


def read(spark, location, fields=FIELDS):
    return FileReader.at(spark, [str(location)], fields).rows()


def test_loads_files_with_different_layouts(spark, tmp_path):
    files = {
        "delivery-1.csv": '\ufeffn;the label;x\r\n1;a,b;1,5\r\n\r\n2;"c;d";2\r\n',
        "2024/delivery-2.csv": '\n  \nx,extra,"the label",n\n"2,5",?,"say ""no""",3',
        "header only 3.csv": "n;the label;x\n",
        "empty-4.csv": "",
    }
    expected = [(1, 1, "a,b", 1.5), (1, 2, "c;d", 2.0), (2, 3, 'say "no"', 2.5)]
    assert_rows_equal(read(spark, write_files(tmp_path, files)), expected)


def test_malformed_field_does_not_affect_other_fields(spark, tmp_path):
    lines = [
        "n;the label;x",
        "S4;a;1",
        "1;b;n/d",
        "2",
        "3;c;4;surplus",
        ";;",
        ";;",
        "n;the label;x",
    ]
    df = read(spark, write_files(tmp_path, {"1.csv": "\n".join(lines)})).drop("file_id")
    null_row = (None, None, None)
    repeated_header = (None, "the label", None)
    assert_rows_equal(
        df,
        [
            (None, "a", 1.0),
            (1, "b", None),
            (2, None, None),
            (3, "c", 4.0),
            null_row,
            null_row,
            repeated_header,
        ],
    )


def test_arbitrary_text_round_trips_through_csv_writer(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choices('";,\\ \t#é🔌a', k=n % 9 + 1)) for n in range(400)]
    texts.append('long "; ' * 30_000)
    files, expected = {}, []
    dialects = [
        (";", csv.QUOTE_MINIMAL),
        (",", csv.QUOTE_MINIMAL),
        (",", csv.QUOTE_ALL),
    ]
    for file_id, (sep, quoting) in enumerate(dialects):
        records = [(text, n, text[::-1]) for n, text in enumerate(texts)]
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=sep, quoting=quoting).writerows(
            [("a", "n", "b"), *records]
        )
        files[f"{file_id}.csv"] = buffer.getvalue()
        expected += [(file_id, *record) for record in records]
    fields = (
        Field("a", "a", plain_text),
        Field("n", "n", integer),
        Field("b", "b", plain_text),
    )
    assert_rows_equal(read(spark, write_files(tmp_path, files), fields), expected)


@pytest.mark.parametrize(
    ("last_line", "last_row"),
    [
        ("1;2;end", (2, "end", 1.0)),
        ("1;2;the label", (2, "the label", 1.0)),
        ("x;n;the label", (None, "the label", None)),
    ],
)
def test_splits_large_file_across_partitions_and_drops_only_header(
    spark, tmp_path, last_line, last_row
):
    lines = ["x;n;the label", *(f"0,5;{n};é{n}" for n in range(3000)), last_line, ""]
    write_files(tmp_path, {"1.csv": "\r\n".join(lines)})
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        df = read(spark, tmp_path)
        assert df.selectExpr("spark_partition_id()").distinct().count() > 10
        assert_rows_equal(
            df, [(1, n, f"é{n}", 0.5) for n in range(3000)] + [(1, *last_row)]
        )


def test_compressed_files_and_glob_patterns(spark, tmp_path):
    (tmp_path / "week-7.csv.gz").write_bytes(gzip.compress(b"n,the label,x\n1,a,2\n"))
    write_files(tmp_path, {"week-8.txt": "n,the label,x\n2,b,3\n"})
    assert_rows_equal(read(spark, tmp_path / "*.gz"), [(7, 1, "a", 2.0)])


@pytest.mark.parametrize("direct_schemes", ["file", "none"])
def test_header_removal_preserves_data_lines_with_direct_read_or_scan(
    spark, tmp_path, direct_schemes
):
    edge_case_lines = [
        '\ufeffa\\";"#',
        "#1",
        " \tx\r\r",
        "a\rb",
        "\x00z",
        "",
        "\r",
        "🔌",
    ]
    edge_case_content = "\n".join(["﻿", " ", "the header", *edge_case_lines])
    files = {"é %1.csv": edge_case_content, "2.csv": "\n﻿\nh\n2", "3.csv": "h\nh"}
    with configured(spark, {DIRECT_SCHEMES_KEY: direct_schemes}):
        deliveries = Deliveries.at(
            spark, write_files(tmp_path, files | {"4.csv": " \n"})
        )
    assert_rows_equal(
        deliveries.headers.select("file_id", "header"),
        [(1, "the header"), (2, "h"), (3, "h"), (4, None)],
    )
    expected = [
        *((1, line) for line in edge_case_lines if line.strip()),
        (2, "2"),
        (3, "h"),
    ]
    assert_rows_equal(
        deliveries.split_lines(deliveries.column_names()).select("file_id", "line"),
        expected,
    )


def test_finds_headers_without_scanning_files(spark, tmp_path):
    (tmp_path / "1.csv.gz").write_bytes(gzip.compress(b"zipped\n1"))
    files = list_files(
        spark, write_files(tmp_path, {"été #2 %41?.csv": "\nplain\r\n2"})
    )
    headers_df = find_headers(files, scan=lambda: pytest.fail("the files were scanned"))
    assert_rows_equal(headers_df.select("header"), [("zipped",), ("plain\r",)])


def test_skips_and_logs_files_missing_required_columns(spark, tmp_path, log):
    files = {
        "good-1.csv": "n;the label;x\n1;a;1",
        "tabs-2.csv": "n\tthe label\tx\n2\tb\t2",
        "cased-3.csv": "n;The Label;x\n3;c;3",
    }
    assert_rows_equal(
        loading.load_files(spark, write_files(tmp_path, files), "loaded", FIELDS),
        [(1, 1, "a", 1.0)],
    )
    assert "tabs-2.csv: no column 'n', 'the label', 'x'" in log.text
    assert "cased-3.csv: no column 'the label'" in log.text


def test_load_writes_report_of_all_skipped_files(spark, tmp_path, log):
    location = write_files(
        tmp_path, {f"{file_id}.csv": "Indisponible" for file_id in range(150)}
    )
    loading.load_files(spark, location, "loaded", FIELDS)
    (report_path,) = re.findall(
        r"Skipped 150 files in all; they are listed at (\S+)", log.text
    )
    assert_rows_equal(
        spark.read.parquet(report_path).select("file_id", "sep"),
        [(file_id, ",") for file_id in range(150)],
    )
    assert (
        log.text.count("no column") == 100
        and spark.table("loaded_files").count() == 150
    )


def test_schema_inference_enforces_configured_column_limit(spark, tmp_path):
    with configured(spark, {MAX_INFERRED_COLUMNS_KEY: 2}), pytest.raises(
        SourceError, match=MAX_INFERRED_COLUMNS_KEY
    ):
        loading.load_all_columns(
            spark, write_files(tmp_path, {"1.csv": "a;b;c"}), "loaded"
        )


def test_corrupt_gzip_file_fails_load(spark, tmp_path):
    with pytest.raises(SourceError, match="cannot be read"):
        read(spark, write_files(tmp_path, {"1.csv.gz": "not compressed at all"}))


def test_load_replaces_existing_view_with_materialized_data(spark, tmp_path, log):
    spark.range(1).createOrReplaceTempView("loaded")
    label = "much longer than twenty characters"
    loading.load_files(
        spark,
        write_files(tmp_path, {"1.csv": f"n;the label;x\n1;{label};"}),
        "loaded",
        FIELDS,
    )
    write_files(tmp_path, {"1.csv": "overwritten"})
    assert_rows_equal(spark.table("loaded"), [(1, 1, label, None)])
    assert (
        "label: string" in log.text
        and f"{label} | NULL" in log.text
        and "Views of the session" in log.text
    )


@pytest.mark.parametrize(
    ("location", "view"),
    [(None, "v"), (" ", "v"), ("/nowhere", None), ("/nowhere", "")],
)
def test_rejects_blank_arguments_before_reading(spark, location, view):
    with pytest.raises(SettingError, match="missing or blank"):
        loading.load_files(spark, location, view, FIELDS)


@pytest.mark.parametrize("location", ["/no/such/folder", "unknown-scheme://host/files"])
def test_error_message_includes_unreadable_location(spark, location):
    with pytest.raises(SourceError, match=location):
        loading.load_files(spark, location, "loaded", FIELDS)


def test_infers_narrowest_common_type_across_files(spark, tmp_path):
    files = {
        "1.csv": f"a;b;c;d;e;f;file_id\n1;1;{'9' * 30};2023-01-08;TRUE;1;1\n",
        "2.csv": 'f,e,d,b,a,A\nx,false,2023-01-08 10:00,"1,5",5000000000,\n',
    }
    df = loading.load_all_columns(spark, write_files(tmp_path, files), "loaded")
    assert df.schema.simpleString() == (
        "struct<file_id:bigint,a:bigint,b:double,c:decimal(38,0),d:timestamp_ntz,e:boolean,f:string,"
        "file_id_:int,A_:string>"
    )
    first_row = (1, 1, 1.0, Decimal("9" * 30), datetime(2023, 1, 8), True, "1", 1, None)
    assert_rows_equal(
        df,
        [
            first_row,
            (
                2,
                5_000_000_000,
                1.5,
                None,
                datetime(2023, 1, 8, 10),
                False,
                "x",
                None,
                None,
            ),
        ],
    )


def test_loads_extra_columns_alongside_declared_schema(spark, tmp_path):
    header = "date_fin;week;Segment client;conso_lissee_tr_ref;conso_lissee_tn_ref"
    lines = [
        (1, 1, f"{header};Code zone;Lot `n°`.v2"),
        (1, 2, "2023-01-08;1;Entreprises;n/d;2,5;7;0,5"),
        (1, 3, "à venir;2"),
        (2, 1, f"Provisoire;{header}"),
        (2, 2, "true;2023-01-15;2;;1;2"),
        (3, 1, "Export indisponible"),
        (3, 2, "Incident"),
    ]
    df = load_inferred_files(spark, write_tables(tmp_path, segment_csv=lines))
    assert df.dtypes[6:] == [
        ("code_zone", "int"),
        ("lot__n___v2", "double"),
        ("provisoire", "boolean"),
    ]
    expected = [
        (1, date(2023, 1, 8), 1, "Entreprises", None, 2.5, 7, 0.5, None),
        (1, None, 2, None, None, None, None, None, None),
        (2, date(2023, 1, 15), 2, None, 1.0, 2.0, None, None, True),
    ]
    assert_rows_equal(df, expected)


def test_validation_preserves_raw_text_of_rejected_lines(spark, tmp_path):
    files = {"1.csv": "n;the label;x\n1;a;1\n2;b\nS4;c;3\n;;", "2.csv": "n;x\n1;1"}
    validator = FileValidator(
        Deliveries.at(spark, write_files(tmp_path, files)), FIELDS
    )
    rejected_df = validator.rejected_lines()
    bad_header_rows = [(2, "n;x", "bad_header"), (2, "1;1", "bad_header")]
    assert_rows_equal(
        rejected_df.drop("file"),
        [(1, "2;b", "wrong_width"), (1, "S4;c;3", "unreadable"), *bad_header_rows],
    )
    assert_rows_equal(
        validator.summary(rejected_df),
        [(1, True, 4, 1, 1, 2), (2, False, 1, None, None, None)],
    )


def test_restored_files_preserve_archived_line_order(spark, tmp_path):
    archive_df = make_df(
        spark,
        "segment_csv",
        [(5, 30, ""), (5, 2, "\ufeffa;b\r"), (6, 1, "other"), (5, 31, '"é";2\r')],
    )
    restore_files(archive_df, str(tmp_path))
    (restored_path,) = tmp_path.glob("file_id=5/*.txt")
    assert restored_path.read_bytes().decode() == '\ufeffa;b\r\n\n"é";2\r\n'


def test_large_file_restored_in_chunks_loads_same_rows(spark, tmp_path):
    lines = [""] * 150 + ["n;the label;x"] + [f"{n};a;1" for n in range(500)]
    with configured(spark, {ROWS_PER_TASK_KEY: 100}):
        restore_files(
            make_df(
                spark,
                "segment_csv",
                [(1, line_no, line) for line_no, line in enumerate(lines, 1)],
            ),
            str(tmp_path),
        )
    assert len(list(tmp_path.glob("file_id=1/piece=*"))) == 7
    assert_rows_equal(read(spark, tmp_path), [(1, n, "a", 1.0) for n in range(500)])
