import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from furrow.llm import jobs
from furrow.llm import positive_unlabelled as learning
from furrow.llm.cues import Cues
from furrow.llm.quality import score_quality, shape_features, train_quality
from furrow.llm.toxicity import remove_toxic, score_toxicity, train_toxicity
from furrow.llm.words import Words
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# Synthetic stand-ins for toxic words.
TOXIC_WORDS = ["grobnak", "snivelwort", "muckling", "dolthead"]


def make_positive_unlabelled_data(prior, seed=0):
    """Sample two Gaussian clusters: 1000 labelled positives, then 3000 unlabelled rows."""
    rng = np.random.default_rng(seed)
    true_labels = np.append(np.ones(1000, bool), rng.random(3000) < prior)
    features = rng.normal(size=(4000, 3)) + np.where(true_labels, 1.5, -1.5)[:, None]
    return features, np.arange(4000) < 1000, true_labels


def ids(spark, doc_ids):
    return spark.createDataFrame(
        [(doc_id,) for doc_id in doc_ids], "doc_id long"
    ).coalesce(1)


def make_toxic_text(seed):
    return f"{prose(seed, 30)} {' '.join(random.Random(seed).sample(TOXIC_WORDS, 2))}"


@pytest.mark.parametrize("prior", [0.2, 0.8])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    features, positive_mask, true_labels = make_positive_unlabelled_data(prior)
    estimated_prior = learning.estimate_prior(
        features, positive_mask, ~positive_mask, 1e-3
    )
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    scores = learning.fit(
        features, positive_mask, ~positive_mask, estimated_prior, 1e-3
    ).scores(features)
    assert ((scores >= 0.5) == true_labels).mean() > 0.97


def test_negative_class_risk_stays_near_zero_when_model_can_overfit():
    features = learning.IncidenceMatrix(np.arange(200), np.arange(200), (200, 200))
    positive_mask = np.arange(200) < 100
    scores = learning.fit(features, positive_mask, ~positive_mask, 0.4, 0.0).scores(
        features
    )
    # Without the non-negative correction, the risk would reach -0.4.
    assert scores[~positive_mask].mean() - 0.4 * scores[positive_mask].mean() > -0.02


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, [(i % 100, prose(i, 3)) for i in range(300)])
    sample_df = learning.draw_training_sample(docs_df, ids(spark, range(50)), 10)
    assert sample_df.agg(F.sum("positive"), F.sum("unlabelled")).first()[0] <= 10
    assert sample_df.count() <= 20
    assert_same_rows(
        sample_df,
        learning.draw_training_sample(
            docs_df.repartition(5), ids(spark, range(50)), 10
        ),
    )


def test_shape_features_are_independent_of_batching():
    texts = [b"", b"a a", b"a a a a a a a", b"A, b!", prose(1, 50).encode(), b"a"]
    assert (
        shape_features(texts) == np.vstack([shape_features([text]) for text in texts])
    ).all()


def test_quality_detects_spam_and_scores_edge_cases(spark):
    # Synthetic spam: a single repeated word.
    rows = [
        (doc_id, prose(doc_id, 60) if doc_id % 5 else f"{prose(doc_id, 1)} " * 60)
        for doc_id in range(400)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + make_edge_case_rows()), "score", "Quality", "key"
    )
    model = train_quality(
        docs_df, ids(spark, [None, 1, *[doc_id for doc_id in range(250) if doc_id % 5]])
    )
    assert model.linear.prior == pytest.approx(0.8, abs=0.06)
    scored_rows = score_quality(docs_df, model).collect()
    assert len(scored_rows) == len(rows + make_edge_case_rows())
    assert all(0 <= row.quality <= 1 and row.score == "mine" for row in scored_rows)
    quality_by_id = {row.doc_id: row.quality for row in scored_rows}
    assert all(
        (quality_by_id[doc_id] >= 0.7) == bool(doc_id % 5) for doc_id in range(250, 400)
    )
    assert quality_by_id[901] == quality_by_id[902]


def test_quality_learns_words_absent_from_positive_examples(spark):
    # Synthetic spam that shape features alone cannot distinguish from normal text.
    rows = [
        (doc_id, prose(doc_id, 60) + " jackpot" * (doc_id % 4 == 0))
        for doc_id in range(600)
    ]
    docs_df = documents(spark, rows)
    model = train_quality(
        docs_df, ids(spark, [doc_id for doc_id in range(400) if doc_id % 4])
    )
    scored_rows = score_quality(docs_df, model).where("doc_id >= 400").collect()
    assert all((row.quality >= 0.7) == bool(row.doc_id % 4) for row in scored_rows)


def test_toxicity_scans_full_text_and_preserves_edge_case_rows(spark):
    rows = [
        (doc_id, prose(doc_id, 30) if doc_id % 8 else make_toxic_text(doc_id))
        for doc_id in range(600)
    ]
    long_toxic_row = (700, f"{prose(700, 30_000)} {' '.join(TOXIC_WORDS).upper()}!")
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, long_toxic_row, *make_edge_case_rows()]),
        "score",
        "positive",
    )
    model = train_toxicity(docs_df, ids(spark, range(0, 400, 8)), prior=1 / 8)
    clean_rows = [row for row in rows if row[0] % 8] + make_edge_case_rows()
    assert_same_rows(
        remove_toxic(docs_df, model), [(*row, *["mine"] * 4) for row in clean_rows]
    )


def test_toxicity_detects_unseen_inflections_by_stem(spark):
    # Synthetic inflections; no suffix appears in more than one text.
    suffixes = map("".join, product("abcdefgh", repeat=3))

    def make_inflected_text(seed):
        return " ".join(
            [prose(seed, 30), *[TOXIC_WORDS[0] + next(suffixes) for _ in range(2)]]
        )

    rows = [
        (doc_id, prose(doc_id, 32) if doc_id % 8 else make_inflected_text(doc_id))
        for doc_id in range(600)
    ]
    docs_df = documents(spark, rows)
    model = train_toxicity(docs_df, ids(spark, range(0, 400, 8)), prior=1 / 8)
    assert_same_rows(remove_toxic(docs_df, model), [row for row in rows if row[0] % 8])


def test_each_distinct_word_counts_once_for_highest_confidence_cue():
    cue_words = Words([b"grobnaks muckling"])
    hashes = np.append(cue_words.hashes(), cue_words.stem_hashes(np.array([0]), 1))
    cues = Cues((hashes >> np.uint64(24)).view(np.int64), np.ones(3), longest_ending=2)
    texts = [
        b"Grobnaks grobnaks",
        b"",
        b"grobnaki grobnakum grobnakiest",
        b"mucklings muckling",
    ]
    counts = np.stack([cues.presence(texts) @ one_hot for one_hot in np.eye(3)], axis=1)
    assert counts.tolist() == [[1, 0, 0], [0, 0, 0], [0, 0, 2], [0, 1, 0]]


def test_handles_empty_corpus_and_no_positive_labels(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "a text")])
    assert (
        score_quality(empty_df, train_quality(empty_df, ids(spark, [1]))).count() == 0
    )
    assert (
        score_toxicity(empty_df, train_toxicity(empty_df, ids(spark, [1]), 0.1)).count()
        == 0
    )
    assert (
        score_quality(single_doc_df, train_quality(single_doc_df, ids(spark, [])))
        .first()
        .quality
        == 0
    )
    assert (
        score_toxicity(
            single_doc_df, train_toxicity(single_doc_df, ids(spark, []), 0.1)
        )
        .first()
        .toxicity
        == 0
    )


@pytest.mark.parametrize(
    "job, label, remainder, folds",
    [(jobs.quality_scores, "quality", 2, 4), (jobs.toxicity_scores, "toxic", 0, 5)],
)
def test_jobs_are_accurate_on_holdout_without_label_leakage(
    spark, medium_data, tmp_path, job, label, remainder, folds
):
    labels_df = jobs.read_table(spark, medium_data, "labels")
    true_labels = {row.doc_id: row[label] for row in labels_df.collect()}
    scored_rows = job(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == remainder)
        for row in scored_rows
    )
    held_out = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) > 0.95
    )

    flipped_label = F.when(
        F.col("doc_id").isin([row.doc_id for row in held_out]), 1 - F.col(label)
    )
    labels_df = labels_df.withColumn(label, flipped_label.otherwise(F.col(label)))
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_data}/documents.parquet")
    assert_same_rows(job(spark, str(tmp_path)), scored_rows)
