"""Tests for resuming pipeline runs and for the CLI entry points, using synthetic texts."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import write_corpus
from tests.support import assert_rows_equal, stopping_at
from thriftwatt.llm.cli import main, pipeline_main
from thriftwatt.llm.pipeline import pack
from thriftwatt.llm.runs import run_stages


@pytest.fixture
def calls():
    return []


@pytest.fixture
def run(spark, tmp_path, calls):
    """Return a function that runs one stage per letter, each appending its letter to the text column."""

    def make_append_stage(letter):
        def stage(spark, docs, data_dir):
            calls.append(letter)
            return docs.withColumn("text", F.concat("text", F.lit(letter)))

        return letter, stage

    data_dir = write_corpus(tmp_path, ["1", None])
    work_dir = str(tmp_path / "work")
    return lambda letters: run_stages(
        spark, data_dir, map(make_append_stage, letters), work_dir=work_dir
    ).select("text")


def test_run_resumes_from_interrupted_stage(run, calls, log):
    with stopping_at("work/b-"):
        run("abc")
    assert_rows_equal(run("abc"), [("1abc",), (None,)])
    assert calls == list("abbc")
    assert "Stage c left 2 rows" in log.text


def test_changed_stage_reruns_downstream_stages(run, calls):
    run("abc")
    assert_rows_equal(run("axc"), [("1axc",), (None,)])
    assert calls == list("abcxc")


def test_changed_input_reruns_all_stages(run, calls, tmp_path):
    run("ab")
    write_corpus(tmp_path, ["another"])
    assert_rows_equal(run("ab"), [("anotherab",)])
    assert calls == list("abab")


def test_operator_does_not_overwrite_existing_output(spark, tmp_path, log):
    args = [
        "document_licenses",
        write_corpus(tmp_path, ["Released under the MIT License."]),
        f"{tmp_path}/out",
    ]
    assert [main(args), main(args)] == [0, 1]
    assert "exists already" in log.text
    assert_rows_equal(
        spark.read.parquet(args[-1]).select("doc_id", "licenses"), [(0, ["MIT"])]
    )


def test_help_describes_operators(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "75%" in capsys.readouterr().out


def test_pipeline_writes_training_sequences(spark, tmp_path, log):
    assert (
        pipeline_main(
            [("packing", pack)],
            [write_corpus(tmp_path, ["one two", None]), f"{tmp_path}/out"],
        )
        == 0
    )
    (sequence,) = spark.read.parquet(f"{tmp_path}/out").collect()
    assert (sequence.doc_ids, sequence.offsets, len(sequence.ids)) == (
        [0, 1],
        [0, 3],
        16,
    )
