"""Rule-based quality filtering at the document and host level.

If most of a host's pages fail the rules, those that pass are likely to be low quality too. Host failure rates
are shrunk towards a beta prior fitted to all hosts, so that a few bad pages do not exclude a small host.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thriftwatt.errors import require_positive
from thriftwatt.functions.names import named
from thriftwatt.llm.arrays import find_runs, mix64
from thriftwatt.llm.corpus import broadcast_or_salted_join
from thriftwatt.llm.tasks import Columns, map_texts
from thriftwatt.llm.words import WHITE_SPACE, Words
from thriftwatt.storage.workspace import materialize_as_parquet

_SIGNALS_SCHEMA = (
    "doc_id bigint, host string, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint"
)
_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
# Minimum and maximum effective sample size of the prior, in documents.
_PRIOR_WEIGHTS = (2.0, 10_000.0)


class BetaPrior(NamedTuple):
    """A beta prior on a host's failure rate, as pseudo-counts of failed and passed documents."""

    failed: float
    passed: float


def flag_low_quality_documents(
    docs: DataFrame,
    *,
    host: str = "source",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    repeat_window: int = 8,
    max_host_failure_rate: float = 0.5,
) -> DataFrame:
    """Return the output of `compute_text_signals` with the following quality columns added.

    base_failed: fewer than `min_words` words, or over `max_repeat_percent` of them in repeated windows.
    host_failure_rate: the smoothed fraction of failed documents on the same host.
    kept: the document passed and its host's failure rate is at most `max_host_failure_rate`.

    A null or empty text has no words and fails. A null host has no rate, so only the document rules apply.
    Duplicate rows and rows with a null doc_id are all counted and returned. Other columns are ignored.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    fails_rules = (F.col("n_words") < min_words) | too_repetitive
    signals = compute_text_signals(docs, host=host, repeat_window=repeat_window)
    flagged_docs = materialize_as_parquet(
        signals.withColumn("base_failed", fails_rules), "signals"
    )
    host_rates = compute_host_failure_rates(flagged_docs).select(
        "host", "host_failure_rate"
    )
    host_passes = F.coalesce(
        F.col("host_failure_rate") <= max_host_failure_rate, F.lit(True)
    )
    is_kept = (~F.col("base_failed") & host_passes).alias("kept")
    return broadcast_or_salted_join(
        flagged_docs, host_rates, "host", how="left"
    ).select(*flagged_docs.columns, "host_failure_rate", is_kept)


def compute_text_signals(
    docs: DataFrame, *, host: str = "source", repeat_window: int = 8
) -> DataFrame:
    """Compute quality signals over each full text, splitting words on ASCII whitespace.

    word_chars counts the code points in words, n_symbols the characters `#*$%&|<>`, n_dup_lines the
    non-blank lines that duplicate an earlier line, and n_repeat_words the words covered by n-grams of
    `repeat_window` words that occur more than once in the text.
    """
    require_positive(repeat_window=repeat_window)
    host_name = named(host).cast("string").alias("host")
    rows = docs.select(
        F.col("doc_id").cast("bigint"), host_name, F.col("text").cast("string")
    )
    return map_texts(
        rows, partial(_compute_batch_signals, repeat_window), _SIGNALS_SCHEMA
    )


def compute_host_failure_rates(flagged_docs: DataFrame) -> DataFrame:
    """Aggregate `base_failed` by non-null host into n_docs, n_failed and host_failure_rate (the posterior mean)."""
    by_host = flagged_docs.where(F.col("host").isNotNull()).groupBy("host")
    host_counts = materialize_as_parquet(
        by_host.agg(
            F.count("*").alias("n_docs"), F.count_if("base_failed").alias("n_failed")
        ),
        "hosts",
    )
    prior = fit_prior(host_counts)
    return host_counts.withColumn(
        "host_failure_rate",
        (F.col("n_failed") + prior.failed) / (F.col("n_docs") + sum(prior)),
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the hosts' true failure rates using the method of moments.

    Sampling variance, which is high for small hosts, is subtracted from the observed variance. Hosts are
    weighted equally, so one that accounts for a third of the corpus does not dominate the prior.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance, mean_inverse_count = host_counts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    if mean is None:
        return BetaPrior(1.0, 1.0)
    min_weight, max_weight = _PRIOR_WEIGHTS
    excess_variance = variance - mean * (1 - mean) * mean_inverse_count
    weight = (
        min(
            max((mean * (1 - mean) - variance) / excess_variance, min_weight),
            max_weight,
        )
        if excess_variance > 1e-12
        else max_weight
    )
    return BetaPrior(mean * weight, (1 - mean) * weight)


def _compute_batch_signals(repeat_window: int, batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    doc_indices, starts, _ = words.windows(repeat_window)
    keys = words.fingerprints(starts, repeat_window) ^ mix64(doc_indices)
    order = np.argsort(keys)
    _, key_counts = find_runs(keys[order])
    is_repeated = words.covered(
        starts[order[np.repeat(key_counts > 1, key_counts)]], repeat_window
    )
    texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    return (
        batch["doc_id"],
        batch["host"],
        words.counts,
        [
            len(text.translate(None, WHITE_SPACE + _UTF8_CONTINUATIONS))
            for text in texts
        ],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        words.sum_per_text(is_repeated),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))
