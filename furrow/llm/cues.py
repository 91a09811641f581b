"""Feature selection for cues: words and stems that distinguish a sample's positive texts.

A classifier with a weight for every word would overfit its few examples. Only words whose frequency
difference is both large and statistically significant become features. In an inflected language
each form of a word may be too rare to qualify, so a *stem*, a word without its last few bytes, can
represent them all.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.arrays import expand_counts, batch_by_size, release_memory
from furrow.llm.minhash import ngram_hashes
from furrow.llm.positive_unlabelled import IncidenceMatrix
from furrow.llm.rows import BLOCK_BYTES, text_bytes, make_text_udf
from furrow.llm.words import Words
from furrow.workspace import store

MAX_CUES = 4096
_MIN_CUE_LIFT = 2.0
_DEDUP_NGRAM_SIZE = 5
_WORD_BITS = 40
_MIN_STEM_LENGTH = 4
# Multiple forms of a stem in one text add evidence, but cap the count so no single text dominates.
_FORMS_PER_TEXT = 3
_NO_STEM = -1


@dataclass(frozen=True)
class Cues:
    """Hashed words and stems, most significant first, with each one's log lift in positive texts.

    A stem matches any word that extends it by at most `longest_ending` bytes.
    """

    words: np.ndarray
    log_lifts: np.ndarray
    longest_ending: int = 0

    def presence(self, texts: list[bytes]) -> IncidenceMatrix:
        """Count distinct matching words per text and cue, assigning each word to its top-ranked cue."""
        text_idx, forms = _hash_words_and_stems(texts, self.longest_ending)
        n_cues = len(self.words)
        matches = (
            pc.index_in(forms.ravel(), pa.array(self.words))
            .fill_null(n_cues)
            .to_numpy()
        )
        cue_idx = matches.reshape(forms.shape).min(axis=0)
        return IncidenceMatrix(
            text_idx[cue_idx < n_cues], cue_idx[cue_idx < n_cues], (len(texts), n_cues)
        )


def select_cues(
    sample_df: DataFrame,
    min_llr: float,
    also_rarer: bool = False,
    longest_ending: int = 0,
) -> Cues:
    """Select the words most significantly overrepresented in positive texts.

    `sample_df` is the output of `draw_training_sample`. Words are ranked by the log-likelihood
    ratio (LLR) of their observed counts against those expected by chance. `also_rarer` includes
    underrepresented words, and a nonzero `longest_ending` includes stems as candidates.
    """
    deduped_df = store(_deduplicate_by_minhash(sample_df), "text-families")
    n_positive, n_other = deduped_df.agg(
        F.count_if("positive"), F.count_if(~F.col("positive"))
    ).first()
    odds = (n_positive + 1) / (n_other + 1)

    positive_freq = F.col("seen")
    other_freq = F.col("rest")
    expected_other_freq = (positive_freq + other_freq) / (1 + odds)
    llr = F.zeroifnull(
        positive_freq * F.log(positive_freq / (odds * expected_other_freq))
    )
    llr += F.zeroifnull(other_freq * F.log(other_freq / expected_other_freq))
    lift = (positive_freq + 1) / (other_freq * odds + 1)
    effect_size = F.greatest(lift, 1 / lift) if also_rarer else lift
    top_cues = (
        _count_words(deduped_df, longest_ending)
        .where((effect_size >= _MIN_CUE_LIFT) & (llr >= min_llr))
        .orderBy(llr.desc(), "word")
        .limit(MAX_CUES)
        .select("word", lift.alias("lift"))
        .collect()
    )
    words = np.array([cue.word for cue in top_cues], np.int64)
    return Cues(words, np.log([cue.lift for cue in top_cues]), longest_ending)


def _count_words(texts_df: DataFrame, longest_ending: int) -> DataFrame:
    """Count each hashed `word` or stem in positive texts (`seen`) and in other texts (`rest`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            release_memory()
            for is_positive in (True, False):
                texts = batch["data"].filter(pc.equal(batch["positive"], is_positive))
                for block in batch_by_size(
                    (text.as_py() for text in texts), BLOCK_BYTES
                ):
                    words, counts = _count_block(block, longest_ending)
                    yield pa.record_batch(
                        {
                            "word": words,
                            "seen": counts * is_positive,
                            "rest": counts * (not is_positive),
                        }
                    )

    return (
        texts_df.select("positive", text_bytes().alias("data"))
        .mapInArrow(count_partition, "word long, seen long, rest long")
        .groupBy("word")
        .agg(F.sum("seen").alias("seen"), F.sum("rest").alias("rest"))
    )


def _count_block(
    texts: list[bytes], longest_ending: int
) -> tuple[np.ndarray, np.ndarray]:
    text_idx, forms = _hash_words_and_stems(texts, longest_ending)
    pairs, pair_counts = np.unique(
        (text_idx << _WORD_BITS | forms)[forms != _NO_STEM], return_counts=True
    )
    capped_occurrences = np.repeat(
        pairs % 2**_WORD_BITS, np.minimum(pair_counts, _FORMS_PER_TEXT)
    )
    return np.unique(capped_occurrences, return_counts=True)


def _hash_words_and_stems(
    texts: list[bytes], longest_ending: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text index and a column of word and stem hashes for each distinct word per text."""

    def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _WORD_BITS)).view(np.int64)

    words = Words(texts)
    text_idx = words.owners()
    hashes = truncate_hashes(words.hashes())
    distinct_idx = np.unique(text_idx << _WORD_BITS | hashes, return_index=True)[1]
    forms = np.full((longest_ending + 1, len(distinct_idx)), _NO_STEM)
    forms[0] = hashes[distinct_idx]
    for suffix_len in range(1, longest_ending + 1):
        has_stem = words.lengths[distinct_idx] >= _MIN_STEM_LENGTH + suffix_len
        forms[suffix_len, has_stem] = truncate_hashes(
            words.stem_hashes(distinct_idx[has_stem], suffix_len)
        )
    return text_idx[distinct_idx], forms


def _deduplicate_by_minhash(sample_df: DataFrame) -> DataFrame:
    """Keep one text per minimum n-gram hash, since near-duplicates are not independent evidence."""

    def compute_minhash(texts: list[bytes]) -> pa.Array:
        ngrams, counts = ngram_hashes(texts, _DEDUP_NGRAM_SIZE)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, expand_counts(counts)[0], ngrams.view(np.int64))
        return pa.array(min_hashes)

    return (
        sample_df.withColumn("family", make_text_udf(compute_minhash, "long")("text"))
        .groupBy("family")
        .agg(
            F.max(F.struct((F.col("positive") > 0).alias("positive"), "text")).alias(
                "chosen"
            )
        )
        .select("chosen.*")
    )
