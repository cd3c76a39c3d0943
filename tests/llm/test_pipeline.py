"""Tests for the pipeline on a corpus with injected data quality issues. All texts, toxic ones included, are synthetic."""

import random

import corpus_pipeline
from tests.llm.support import (
    corpus,
    random_words,
    add_conflicting_columns,
    add_duplicates_and_null_ids,
    write_corpus,
)
from thriftwatt.llm.pipeline import drop_repeated_lines
from thriftwatt.llm.runs import run_stages


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        " ".join(random_words(rng, 60) + ["nincompoop"] * (doc_id < 10))
        for doc_id in range(50)
    ]
    benchmark_text = " ".join(random_words(rng, 12))
    near_duplicate = texts[21] + " with an ending"
    texts += [
        texts[20],
        f"a new line\n{texts[22]}",
        near_duplicate,
        f"it says {benchmark_text}",
        None,
        "",
    ]
    labels = [(doc_id, 1, int(doc_id < 10)) for doc_id in range(2, 40)]
    data_dir = write_corpus(
        tmp_path, texts, labels=labels, benchmark=[(1, benchmark_text)]
    )
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, input_dir: stage_inputs.append(docs) or stage(
            spark, docs, input_dir
        )

    stages = [
        (
            "awkward",
            lambda spark, docs, input_dir: add_duplicates_and_null_ids(
                add_conflicting_columns(docs)
            ),
        )
    ]
    packed = run_stages(
        spark,
        data_dir,
        stages
        + [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )

    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    snapshots = [
        {row.doc_id: row for row in docs.collect()} for docs in [*stage_inputs, packed]
    ]
    dropped_ids = [
        set(before) - set(after) for before, after in zip(snapshots, snapshots[1:])
    ]
    assert dropped_ids == [{None, *range(10)}, {50}, {52}, {53}, set()]
    assert (
        snapshots[4][51].text,
        snapshots[4][51].n_chars,
        snapshots[4][51].n_lines,
    ) == ("a new line", 10, "extra")
    assert all(snapshots[4][doc_id] == snapshots[0][doc_id] for doc_id in range(10, 50))


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_line_dedup_handles_long_document_without_resplitting_per_line(spark):
    lines = [str(i) for i in range(60_000)]
    (cleaned,) = drop_repeated_lines(
        spark, corpus(spark, ["\n".join(lines * 2)]), "unused"
    ).collect()
    assert cleaned.text.split("\n") == lines
