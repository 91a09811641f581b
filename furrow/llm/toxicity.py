"""A toxicity classifier trained on confirmed toxic documents and the unlabelled corpus.

The features (cues) are words and stems that are significantly more common in the confirmed
documents. They are not normalized by length, so a long text does not dilute a few insults. However,
a text twice as long is twice as likely to contain a cue by chance, so each doubling in length
lowers the log odds by 1.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm import positive_unlabelled as learning
from furrow.llm.arrays import expand_counts, to_list_array
from furrow.llm.cues import Cues, select_cues
from furrow.llm.rows import unwrap_rows, wrap_rows, make_text_udf
from furrow.workspace import store

_MIN_LOG_LIKELIHOOD_RATIO = 7.0
_MAX_SUFFIX_BYTES = 5
_REFERENCE_DOC_BYTES = 2048
# Each cue's weight is regularized towards this multiple of its log lift, so a rare cue keeps
# its weight even if other cues already explain the training examples.
_EXPECTED_WEIGHT = 2.0
_WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over binary features indicating the presence of `cues`."""

    cues: Cues
    linear: learning.LinearModel

    def score(self, text: Column | str = "text") -> Column:
        """Return the toxicity score of the full text, from 0 to 1."""

        def score_batch(texts: list[bytes]) -> pa.Array:
            offsets = _length_offsets(np.array([len(text) for text in texts]))
            return pa.array(self.linear.scores(self.cues.presence(texts), offsets))

        return make_text_udf(score_batch, "double")(text)


def train_toxicity(
    docs: DataFrame,
    positives: DataFrame,
    prior: float,
    sample_rows: int = learning.SAMPLE_ROWS,
) -> ToxicityModel:
    """Train on up to `sample_rows` documents with a `doc_id` in `positives` and as many unlabelled.

    `prior` is the fraction of toxic documents in the corpus, estimated from a small audit. No
    negative examples are needed. If there are no positive examples, every score is 0.
    """
    sample = store(
        learning.draw_training_sample(docs, positives, sample_rows), "toxicity-sample"
    )
    cues = select_cues(
        sample, _MIN_LOG_LIKELIHOOD_RATIO, longest_ending=_MAX_SUFFIX_BYTES
    )

    def extract_cue_ids(texts: list[bytes]) -> pa.Array:
        presence = cues.presence(texts)
        return to_list_array(
            np.bincount(presence.rows, minlength=len(texts)),
            presence.columns.astype(np.int16),
        )

    cue_ids = make_text_udf(extract_cue_ids, "array<short>")("text").alias("cues")
    size = F.octet_length("text").alias("size")
    table = (
        sample.select("key", "positive", "unlabelled", size, cue_ids)
        .toArrow()
        .sort_by("key")
    )
    cue_lists = table["cues"].combine_chunks()
    rows = expand_counts(cue_lists.value_lengths().to_numpy())[0]
    features = learning.IncidenceMatrix(
        rows, cue_lists.flatten().to_numpy(), (len(table), len(cues.words))
    )
    label_masks = [table[label].to_numpy() for label in ("positive", "unlabelled")]
    prior_weights = _EXPECTED_WEIGHT * cues.log_lifts
    offsets = _length_offsets(table["size"].to_numpy())
    return ToxicityModel(
        cues,
        learning.fit(
            features, *label_masks, prior, _WEIGHT_DECAY, prior_weights, offsets
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` column. Null or empty text is scored like a short text with no cues."""
    return unwrap_rows(wrap_rows(docs, score=model.score()), toxicity=F.col("score"))


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.where(model.score() < threshold)


def _length_offsets(sizes: np.ndarray) -> np.ndarray:
    return -np.log2(1 + sizes / _REFERENCE_DOC_BYTES)
