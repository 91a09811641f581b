"""Text quality classifier trained on trusted documents and the unlabelled corpus.

Most features are surface statistics, which detect low-quality text in any language. One lexical
feature aggregates the words significantly over- or under-represented in trusted documents, to catch
spam that reads like normal prose.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm import positive_unlabelled as learning
from furrow.llm.arrays import GOLDEN_RATIO_64, to_list_array, mix64, is_run_start
from furrow.llm.cues import Cues, select_cues
from furrow.llm.rows import unwrap_rows, wrap_rows, make_text_udf
from furrow.llm.words import Words
from furrow.workspace import store

# Byte classes whose relative frequencies are features. The last covers all other ASCII symbols.
_STOPS, _EMPHASIS, _MARKS = ".,", "!?", "'\"()-:;"
_BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    "\n",
    _STOPS,
    _EMPHASIS,
    _MARKS,
    set(string.punctuation) - set(_STOPS + _EMPHASIS + _MARKS),
]
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES)
            if chr(byte) in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_REPEAT_NGRAM_SIZES = (2, 5)
_SHORT_WORD_LENGTH = 3
_N_FEATURES = len(_BYTE_CLASSES) + len(_REPEAT_NGRAM_SIZES) + 3
# Strict threshold, since a false-positive cue word would penalise every text that contains it.
_MIN_LOG_LIKELIHOOD_RATIO = 14.0
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A linear model on standardised features."""

    cues: Cues
    centre: np.ndarray
    spread: np.ndarray
    linear: learning.LinearModel

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the quality score of the full text, in [0, 1]."""

        def score_batch(texts: list[bytes]) -> pa.Array:
            standardised = (
                _extract_features(texts, self.cues) - self.centre
            ) / self.spread
            # Round, as a matrix product's last digits depend on the row's position in the batch.
            return pa.array(self.linear.scores(standardised).round(9))

        return make_text_udf(score_batch, "double")(text)


def train_quality(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    sample_rows: int = learning.SAMPLE_ROWS,
) -> QualityModel:
    """Train a quality model on up to `sample_rows` trusted and `sample_rows` unlabelled documents.

    `trusted` lists the trusted `doc_id`s. `prior` is the fraction of distinct texts that are high
    quality, and is estimated from the same sample if omitted. No negative examples are needed.
    With no trusted documents, every score is 0.
    """
    sample = store(
        learning.draw_training_sample(docs, trusted, sample_rows), "quality-sample"
    )
    cues = select_cues(sample, _MIN_LOG_LIKELIHOOD_RATIO, also_rarer=True)

    def featurise_batch(texts: list[bytes]) -> pa.Array:
        return to_list_array(
            np.full(len(texts), _N_FEATURES), _extract_features(texts, cues).ravel()
        )

    features_col = make_text_udf(featurise_batch, "array<double>")("text").alias(
        "features"
    )
    table = (
        sample.select("key", "positive", "unlabelled", features_col)
        .toArrow()
        .sort_by("key")
    )
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, _N_FEATURES)
    )
    # Count each distinct text once, so that heavily duplicated texts do not skew the distribution.
    positive, unlabelled = (
        table[name].to_numpy() > 0 for name in ("positive", "unlabelled")
    )

    n_samples = max(len(features), 1)
    mean = features.sum(axis=0) / n_samples
    # The variance floor keeps standardisation from amplifying near-constant features.
    std = np.sqrt(((features - mean) ** 2).sum(axis=0) / n_samples + 0.1**2)
    standardised = (features - mean) / std
    if prior is None:
        prior = learning.estimate_prior(
            standardised, positive, unlabelled, _WEIGHT_DECAY
        )
    linear_model = learning.fit(
        standardised, positive, unlabelled, prior, _WEIGHT_DECAY
    )
    return QualityModel(cues, mean, std, linear_model)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `quality` column. Identical texts get the same score, and null is scored as empty."""
    return unwrap_rows(wrap_rows(docs, score=model.score()), quality=F.col("score"))


def _extract_features(texts: list[bytes], cues: Cues) -> np.ndarray:
    lexical_score = np.tanh(cues.presence(texts) @ cues.log_lifts / 2)
    return np.column_stack([shape_features(texts), lexical_score])


def shape_features(texts: list[bytes]) -> np.ndarray:
    """Return the square roots of each text's byte and word ratios; all 0 for an empty text.

    Byte ratios cover each byte class. Word ratios cover short words, consecutive duplicate words,
    and words that start a repeat of an earlier 2-gram or 5-gram.
    """
    byte_classes = [
        np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8) for text in texts
    ]
    class_counts = np.array(
        [
            np.bincount(class_ids, minlength=len(_BYTE_CLASSES) + 1)
            for class_ids in byte_classes
        ]
    )
    byte_ratios = class_counts[:, :-1] / np.maximum(
        class_counts.sum(axis=1, keepdims=True), 1
    )

    words = Words(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    matches = [
        text_indices[words.lengths <= _SHORT_WORD_LENGTH],
        text_indices[~is_run_start(text_indices, hashes)],
    ]
    matches += [
        _repeated_ngram_text_indices(text_indices, hashes, size)
        for size in _REPEAT_NGRAM_SIZES
    ]
    match_counts = np.stack(
        [np.bincount(indices, minlength=len(texts)) for indices in matches], axis=1
    )
    return np.sqrt(
        np.hstack([byte_ratios, match_counts / np.maximum(words.counts, 1)[:, None]])
    )


def _repeated_ngram_text_indices(
    text_indices: np.ndarray, hashes: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return the text index of every word n-gram that already occurred in the same text."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = np.zeros(n_ngrams, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes = (
            ngram_hashes * GOLDEN_RATIO_64 + hashes[offset : offset + n_ngrams]
        )
    within_text = text_indices[:n_ngrams] == text_indices[ngram_size - 1 :]
    keys = np.sort(
        (
            text_indices[:n_ngrams] << 40
            | (mix64(ngram_hashes) >> np.uint64(24)).view(np.int64)
        )[within_text]
    )
    return keys[~is_run_start(keys)] >> 40
