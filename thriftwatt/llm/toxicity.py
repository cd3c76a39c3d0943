"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences is the sum of the `SubsequenceKernel` over their word pairs, which makes it
robust to inserted or deleted characters. The SVM is linear in the Nystroem feature space, so a sentence's
margin is a sum of per-word contributions, each computed only once. A text's score is based on its maximum
sentence margin and its number of offending words, however long the text is.

Labels may apply to single sentences or longer texts. All sentences of a clean text are treated as clean. In a
toxic text, the sentences whose stems and words are most associated with toxicity (cues) are treated as toxic.
"""

import math
import zlib
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from thriftwatt.errors import require_positive
from thriftwatt.llm.arrays import offsets
from thriftwatt.llm.corpus import (
    compact_partitions,
    broadcast_or_salted_join,
    select_texts_by_id,
)
from thriftwatt.llm.linear_models import fit_logistic, fit_svm, sigmoid
from thriftwatt.llm.sentences import Sentences
from thriftwatt.llm.string_kernel import Landmarks, SubsequenceKernel
from thriftwatt.llm.tasks import Columns, map_texts
from thriftwatt.storage.workspace import checkpoint_with_metrics

_EXAMPLES_SCHEMA = "toxic boolean, words array<string>, cue string"
_MIN_STEM_LENGTH = 3
# Assumed factor by which a cue increases the odds that a text is toxic.
_CUE_ODDS = 50
_MAX_CUES = 20_000
_SENTENCES_PER_TEXT = {True: 4, False: 2}
_OBFUSCATED_FRACTION = 0.1
_CONFIDENT_MARGIN = 3
_OFFENDING_COUNT_CAP = 4
_SENTENCE_COUNT_CAP = 128
_SENTENCE_BATCH_SIZE = 1000
_WORD_CACHE_SIZE = 2**20


@dataclass(frozen=True)
class SentenceSVM:
    """Sentence classifier whose margin is `bias` plus each word's landmark similarities weighted by `coefficients`."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    def word_margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's contribution to the sentence margin."""
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
        )
        slots = hashes % _WORD_CACHE_SIZE
        entries = self._remembered[slots]
        misses = np.flatnonzero(entries["hash"] != hashes)
        entries["hash"] = hashes
        entries["margin"][misses] = self.landmarks.project(
            [words[idx] for idx in misses.tolist()], self.coefficients
        )
        self._remembered[slots[misses]] = entries[misses]
        return entries["margin"]

    @cached_property
    def _remembered(self) -> np.ndarray:
        """Direct-mapped cache of word margins. A dictionary would use ten times the memory."""
        return np.zeros(_WORD_CACHE_SIZE, [("hash", np.uint64), ("margin", np.float64)])

    def sentence_margins(self, sentences: Sentences) -> np.ndarray:
        """Return the margin of each sentence. A positive margin predicts toxicity."""
        return (
            sentences.per_sentence(np.add, self.word_margins(sentences.vocabulary))
            + self.bias
        )

    def evidence(self, sentences: Sentences) -> np.ndarray:
        """Return per-text features: maximum sentence margin, soft count of offending words and log sentence count.

        A single borderline word matters less in a long text. The sentence count is capped so padding cannot mask toxicity.
        """
        word_margins = self.word_margins(sentences.vocabulary)
        margins = np.minimum(
            sentences.per_sentence(np.add, word_margins) + self.bias, _CONFIDENT_MARGIN
        )
        n_offending = sentences.per_sentence(
            np.add, np.clip(word_margins + self.bias + 0.5, 0, 1)
        )
        return np.column_stack(
            (
                sentences.per_text(np.maximum, margins, -1.0),
                np.minimum(
                    sentences.per_text(np.add, n_offending, 0.0), _OFFENDING_COUNT_CAP
                ),
                np.log1p(np.minimum(np.diff(sentences.bounds), _SENTENCE_COUNT_CAP)),
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic calibration of the SVM: a text's log odds are `intercept` plus its `evidence` weighted by `slopes`."""

    machine: SentenceSVM
    slopes: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text without words."""
        sentences = Sentences(texts)
        has_words = np.diff(sentences.bounds) > 0
        return (
            sigmoid(self.machine.evidence(sentences) @ self.slopes + self.intercept)
            * has_words
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's doc_id and score, the probability that the text as a whole is toxic.

    The score depends only on the text. Null texts and texts without words score 0. Duplicate rows and null
    ids are preserved, other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        texts, partial(_score_batch, broadcast_model), "doc_id bigint, score double"
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_texts_per_label: int = 4000,
    n_landmarks: int = 256,
    cost: float = 1.0,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Train a toxicity model on the texts in `docs` labelled 0 or 1 in `labels` (doc_id, toxic).

    At most `max_texts_per_label` texts per class are sampled by id hash, and at most four sentences
    per text are collected for training. Other labels, including null, are ignored. Identical texts are
    deduplicated and treated as toxic if any of their labels is toxic. If either class has no examples,
    the returned model scores every text 0.
    """
    require_positive(
        max_texts_per_label=max_texts_per_label, n_landmarks=n_landmarks, cost=cost
    )
    sample, n_labelled = _sample_labelled_texts(
        select_texts_by_id(docs), labels, max_texts_per_label
    )
    sample, n_sampled = _checkpoint_with_label_counts(sample)
    cues = _select_cues(sample, n_sampled["toxic"], n_sampled["clean"])
    examples = sorted(
        map_texts(sample, partial(_label_sentences, cues), _EXAMPLES_SCHEMA).collect()
    )
    if len({example.toxic for example in examples}) < 2:
        constant_svm = SentenceSVM(Landmarks(kernel, []), np.zeros(0), -1)
        return ToxicityModel(constant_svm, np.zeros(3), -math.inf)

    # Hard negative mining: add the clean sentences that the initial SVM scores highest, then refit.
    initial_svm = _fit_svm(examples, kernel, n_landmarks, cost)
    examples += sorted(
        map_texts(
            sample.where("NOT toxic"),
            partial(_select_most_toxic_sentences, initial_svm),
            _EXAMPLES_SCHEMA,
        ).collect()
    )
    svm = _fit_svm(examples, kernel, n_landmarks, cost)

    calibration_df = map_texts(
        sample,
        partial(_extract_calibration_features, svm),
        "toxic boolean, share double, evidence array<double>",
    )
    is_toxic, base_weights, features = map(
        np.array, zip(*sorted(calibration_df.collect()))
    )
    weights = base_weights * np.where(
        is_toxic,
        n_labelled["toxic"] / n_sampled["toxic"],
        n_labelled["clean"] / n_sampled["clean"],
    )
    return ToxicityModel(svm, *fit_logistic(features, is_toxic, weights))


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, max_texts: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return a sample of at most `max_texts` texts per class, and the class counts before sampling."""
    label = F.col("toxic").try_cast("int")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max(label) == 1).alias("toxic"))
    )
    matched_labels = valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    matched_labels, counts = _checkpoint_with_label_counts(matched_labels)
    class_dfs = matched_labels.where("toxic"), matched_labels.where("NOT toxic")
    toxic, clean = (
        df.orderBy(F.xxhash64("doc_id")).limit(max_texts) for df in class_dfs
    )
    sampled_texts = broadcast_or_salted_join(texts, toxic.union(clean), "doc_id")
    deduplicated = sampled_texts.groupBy(F.make_valid_utf8("text").alias("text")).agg(
        F.max("toxic").alias("toxic")
    )
    return deduplicated, counts


def _checkpoint_with_label_counts(
    labelled: DataFrame,
) -> tuple[DataFrame, dict[str, int]]:
    return checkpoint_with_metrics(
        compact_partitions(labelled),
        toxic=F.count_if("toxic"),
        clean=F.count_if(~F.col("toxic")),
    )


def _select_cues(sample: DataFrame, n_toxic: int, n_clean: int) -> dict[str, float]:
    """Map the stems most associated with toxicity to their log-likelihood ratio (cue rate versus base rate)."""
    counts = map_texts(sample, _count_stems, "stem string, toxic bigint, clean bigint")
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    cue_rate = _CUE_ODDS * base_rate / (_CUE_ODDS * base_rate + 1 - base_rate)
    strength = F.sum("toxic") * math.log(cue_rate / base_rate) + F.sum(
        "clean"
    ) * math.log((1 - cue_rate) / (1 - base_rate))
    cues = counts.groupBy("stem").agg(strength.alias("strength")).where("strength > 0")
    return dict(cues.orderBy(F.desc("strength"), "stem").limit(_MAX_CUES).collect())


def _get_stems(word: str) -> list[str]:
    """Return the prefixes of `word`, plus the full word with a `$` end marker."""
    return [
        *(word[:length] for length in range(_MIN_STEM_LENGTH, len(word) + 1)),
        f"{word}$",
    ]


def _count_stems(batch: pa.RecordBatch) -> Columns:
    """Count stem occurrences per class, counting each distinct word once per text."""
    sentences = Sentences(batch["text"])
    word_counts = Counter()
    stem_counts = {True: Counter(), False: Counter()}
    for toxic, start, stop in zip(
        batch["toxic"].to_pylist(), sentences.bounds, sentences.bounds[1:]
    ):
        word_counts.update(zip(repeat(toxic), sentences.words(start, stop)))
    for (toxic, word), n_texts in word_counts.items():
        for stem in _get_stems(word):
            stem_counts[toxic][stem] += n_texts
    stems = list(stem_counts[True].keys() | stem_counts[False].keys())
    return (
        stems,
        [stem_counts[True][stem] for stem in stems],
        [stem_counts[False][stem] for stem in stems],
    )


def _label_sentences(cues: Mapping[str, float], batch: pa.RecordBatch) -> Columns:
    """Propagate each text's label to its top sentences by cue strength.

    In a toxic text, only sentences above half of the text's maximum strength are selected.
    """
    sentences = Sentences(batch["text"])
    word_strengths = {
        word: max(map(cues.get, _get_stems(word), repeat(0.0)))
        for word in sentences.vocabulary
    }
    strengths = sentences.per_sentence(
        np.maximum, np.array(list(word_strengths.values()))
    )
    selected = []
    for toxic, start, stop in zip(
        batch["toxic"].to_pylist(), sentences.bounds, sentences.bounds[1:]
    ):
        top_indices = (
            start
            + np.argsort(-strengths[start:stop], kind="stable")[
                : _SENTENCES_PER_TEXT[toxic]
            ]
        )
        if toxic:
            top_indices = top_indices[
                2 * strengths[top_indices] > strengths[top_indices[:1]]
            ]
        selected += zip(repeat(toxic), top_indices)
    return _build_examples(sentences, selected, word_strengths)


def _select_most_toxic_sentences(
    machine: SentenceSVM, batch: pa.RecordBatch
) -> Columns:
    sentences = Sentences(batch["text"])
    margins = machine.sentence_margins(sentences)
    spans = zip(batch["toxic"].to_pylist(), sentences.bounds, sentences.bounds[1:])
    selected = [
        (toxic, start + np.argmax(margins[start:stop]))
        for toxic, start, stop in spans
        if start < stop
    ]
    return _build_examples(
        sentences,
        selected,
        dict(zip(sentences.vocabulary, machine.word_margins(sentences.vocabulary))),
    )


def _build_examples(
    sentences: Sentences, selected: list[tuple[bool, int]], weights: Mapping[str, float]
) -> Columns:
    """Return the label, words and highest-weighted word (`cue`) of each `selected` sentence."""
    sentence_words = [sentences.words(idx) for _, idx in selected]
    return (
        [toxic for toxic, _ in selected],
        sentence_words,
        [max(words, key=weights.__getitem__) for words in sentence_words],
    )


def _fit_svm(
    examples: list[Row], kernel: SubsequenceKernel, n_landmarks: int, cost: float
) -> SentenceSVM:
    """Fit the SVM, using the most frequent toxic cues and the most confusable clean words as landmarks."""
    toxic_cues, clean_cues = (
        Counter(row.cue for row in examples if row.toxic == label)
        for label in (True, False)
    )
    top_cues = toxic_cues.most_common(math.ceil(0.75 * n_landmarks))
    top_cues += clean_cues.most_common(n_landmarks - len(top_cues))
    landmarks = Landmarks(kernel, sorted(dict(top_cues)))

    toxic_examples = enumerate(row for row in examples if row.toxic)
    obfuscated = [
        [_obfuscate_word(word, seed) if word == row.cue else word for word in row.words]
        for seed, row in toxic_examples
    ]
    sentences = [row.words for row in examples] + obfuscated
    starts = range(0, len(sentences), _SENTENCE_BATCH_SIZE)
    features = (
        _embed(landmarks, sentences[start : start + _SENTENCE_BATCH_SIZE])
        for start in starts
    )
    weights, bias = fit_svm(
        features,
        np.array([row.toxic for row in examples] + [True] * len(obfuscated)),
        cost,
    )
    return SentenceSVM(landmarks, landmarks.whitening @ weights, bias)


def _obfuscate_word(word: str, seed: int) -> str:
    """Insert an underscore into `word`. Used as data augmentation to make the SVM robust to obfuscation."""
    position = 1 + seed % max(len(word) - 1, 1)
    return f"{word[:position]}_{word[position:]}"


def _embed(landmarks: Landmarks, sentences: list[list[str]]) -> np.ndarray:
    words, codes = np.unique(
        [word for sentence in sentences for word in sentence], return_inverse=True
    )
    embeddings = landmarks.project(words.tolist(), landmarks.whitening).astype(
        np.float32
    )
    bounds = offsets([len(sentence) for sentence in sentences])
    return np.array(
        [
            embeddings[codes[start:end]].sum(axis=0)
            for start, end in zip(bounds, bounds[1:])
        ]
    )


def _extract_calibration_features(
    machine: SentenceSVM, batch: pa.RecordBatch
) -> Columns:
    """Return the labels, sample weights and features for calibration.

    The SVM is more confident on insults seen in training than on unseen ones, so each toxic text also
    contributes an obfuscated copy.
    """
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
    obfuscated = Sentences(batch["text"].filter(batch["toxic"]))
    obfuscated.vocabulary = [
        _obfuscate_word(word, zlib.crc32(word.encode()))
        for word in obfuscated.vocabulary
    ]
    features = [
        *machine.evidence(Sentences(batch["text"])),
        *machine.evidence(obfuscated),
    ]
    weights = np.append(
        1 - _OBFUSCATED_FRACTION * is_toxic, _OBFUSCATED_FRACTION * is_toxic[is_toxic]
    )
    return np.append(is_toxic, is_toxic[is_toxic]), weights, features


def _score_batch(model: Broadcast, batch: pa.RecordBatch) -> Columns:
    return batch["doc_id"], model.value.scores(batch["text"])
