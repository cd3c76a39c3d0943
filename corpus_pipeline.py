"""The corpus pipeline: from raw documents to packed training sequences.

spark-submit corpus_pipeline.py DATA_DIR OUTPUT [--work-dir FOLDER]
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from thriftwatt.llm import cli, pipeline, runs

STAGES = [
    ("toxicity", pipeline.drop_toxic),
    ("line_dedup", pipeline.drop_repeated_lines),
    ("jaccard_join", pipeline.drop_near_duplicates),
    ("decontamination", pipeline.drop_contaminated),
    ("packing", pipeline.pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `STAGES` on the documents table in `data_dir` and return the packed token pieces."""
    return runs.run_stages(spark, data_dir, STAGES)


if __name__ == "__main__":
    sys.exit(cli.pipeline_main(STAGES))
