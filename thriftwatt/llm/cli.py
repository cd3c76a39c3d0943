"""Command-line interfaces for the corpus operators and the pipeline."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from thriftwatt.errors import SettingError, SourceError, require_text
from thriftwatt.llm import queries
from thriftwatt.llm.packing import training_sequences
from thriftwatt.llm.runs import Stage, run_stages
from thriftwatt.session import build_session
from thriftwatt.storage.files import SharedPath

log = logging.getLogger("thriftwatt")

_QUERIES = (
    queries.url_verdicts,
    queries.page_texts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.document_licenses,
    queries.deduplicated_lines,
    queries.near_duplicate_classes,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Apply one operator to a directory of tables, write the full result, and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="python -m thriftwatt.llm", description="Apply one corpus operator."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        help_text = inspect.getdoc(query).replace("%", "%%")
        _add_path_arguments(
            subparsers.add_parser(query.__name__, help=help_text)
        ).set_defaults(query=query)
    args = parser.parse_args(argv)
    return _write_job_output(
        lambda spark: args.query(spark, args.data_dir), args.output
    )


def pipeline_main(
    stages: Iterable[tuple[str, Stage]], argv: Sequence[str] | None = None
) -> int:
    """Run `stages`, which must end with packing, write the training sequences, and return the exit status."""
    parser = _add_path_arguments(
        argparse.ArgumentParser(
            description="Turn raw documents into training sequences."
        )
    )
    parser.add_argument(
        "--work-dir",
        help="keep each stage's result here, and resume from those already there",
    )
    args = parser.parse_args(argv)

    def build_sequences(spark: SparkSession) -> DataFrame:
        return training_sequences(
            run_stages(spark, args.data_dir, stages, work_dir=args.work_dir)
        )

    return _write_job_output(build_sequences, args.output)


def _add_path_arguments(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("data_dir", help="the folder of the corpus's Parquet tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    return parser


def _write_job_output(job: Callable[[SparkSession], DataFrame], output: str) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        if SharedPath(spark, require_text(output, "the output folder")).exists():
            raise SettingError(
                f"{output} exists already; the result needs a new folder"
            )
        job(spark).write.parquet(output)
    except (SettingError, SourceError) as error:
        log.error("%s", error)
        return 1
    return 0
