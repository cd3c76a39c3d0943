"""Split a batch of texts into sentences, each a set of words normalized to undo common obfuscations."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from thriftwatt.llm.arrays import offsets, expand_run_ids, concat_ranges, find_runs
from thriftwatt.llm.words import Words

MAX_SENTENCE_WORDS = 16
MAX_WORD_CHARS = 40

_SPACED_LETTERS_RE = re.compile(r"(?<!\S)(?:[^\W\d] ){3,}[^\W\d](?!\w)")
_LONG_WORD_RE = re.compile(rf"\S{{{MAX_WORD_CHARS}}}", re.ASCII)
# Prefilter for the few texts that may match either regex above. Arrow runs it much faster than Python would.
_NEEDS_NORMALIZATION_PATTERN = rf"(?:^|\s)(?:\S ){{3}}|\S{{{MAX_WORD_CHARS}}}"


class Sentences:
    """The sentences in a batch of texts, stored as sets of normalized words.

    Sentences end at `.`, `!`, `?` or a line feed. Words are lowercased and keep only letters and digits.
    Four or more consecutive single letters are joined into one word. Sentences and words that exceed
    `MAX_SENTENCE_WORDS` or `MAX_WORD_CHARS` are split rather than truncated.

    Attributes:
        vocabulary: the distinct words.
        bounds: the index of each text's first sentence, followed by the total sentence count.
    """

    def __init__(self, texts: pa.Array):
        words = Words(_normalize_texts(pc.utf8_lower(texts.fill_null(""))))
        normalized = pc.replace_substring_regex(
            words.vocabulary.cast(pa.large_string()), r"[^\pL\pM\pN]+", ""
        )
        normalized = normalized.dictionary_encode()
        self.vocabulary: list[str] = normalized.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()

        data = np.frombuffer(words.data, np.uint8)
        is_sentence_end = np.isin(data[words.ends - 1], list(b".!?")) | (
            data[words.ends] == ord("\n")
        )
        _, lengths = find_runs(
            offsets(is_sentence_end)[:-1], expand_run_ids(words.counts)
        )
        n_sentences_started = offsets(
            concat_ranges(0, lengths) % MAX_SENTENCE_WORDS == 0
        )
        self.bounds = n_sentences_started[words.bounds]
        packed_pairs = np.sort(
            n_sentences_started[1:] - 1 << 32
            | normalized.indices.to_numpy()[words.codes]
        )
        packed_pairs = packed_pairs[find_runs(packed_pairs)[0]]
        self._codes = packed_pairs & 0xFFFFFFFF
        self._starts = offsets(find_runs(packed_pairs >> 32)[1])

    def words(self, start: int, stop: int | None = None) -> list[str]:
        """Return the sorted distinct words of sentence `start`, or of sentences `[start, stop)` if `stop` is given."""
        codes = self._codes[
            self._starts[start] : self._starts[start + 1 if stop is None else stop]
        ]
        return sorted({self.vocabulary[code] for code in codes.tolist()})

    def per_sentence(self, reducer: np.ufunc, word_values: np.ndarray) -> np.ndarray:
        """Aggregate `word_values`, aligned with `vocabulary`, over each sentence's distinct words (e.g. sum or max)."""
        return reducer.reduceat(word_values[self._codes], self._starts[:-1])

    def per_text(
        self, reducer: np.ufunc, sentence_values: np.ndarray, initial: float
    ) -> np.ndarray:
        """Aggregate `sentence_values` per text (e.g. sum or max), starting from `initial`."""
        aggregated = np.full(len(self.bounds) - 1, initial)
        reducer.at(aggregated, expand_run_ids(np.diff(self.bounds)), sentence_values)
        return aggregated


def _normalize_texts(texts: pa.Array) -> pa.Array:
    needs_normalization = pc.match_substring_regex(texts, _NEEDS_NORMALIZATION_PATTERN)
    joined = [
        _SPACED_LETTERS_RE.sub(lambda match: match[0].replace(" ", ""), text)
        for text in texts.filter(needs_normalization).to_pylist()
    ]
    normalized = [_LONG_WORD_RE.sub(r"\g<0> ", text) for text in joined]
    return pc.replace_with_mask(
        texts, needs_normalization, pa.array(normalized, texts.type)
    )
