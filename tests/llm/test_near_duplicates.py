import random

import pytest

from furrow.llm import jobs
from furrow.llm.components import connected_components
from furrow.llm.minhash import LshBanding, ngram_hashes
from furrow.llm.near_duplicates import deduplicate_by_similarity, similarity_classes
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows


def brute_force_near_duplicates(rows):
    """Yield (doc_id, class_id, n_links) for each row using an all-pairs comparison."""
    texts = [text or "" for _, text in rows]
    shingle_sets = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else {text}
        )
        for text, words in zip(texts, map(words_of, texts))
    ]
    adjacency = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if 9 * len(a & b) >= 4 * (len(a) + len(b))
        }
        for a in shingle_sets
    ]
    for (doc_id, _), neighbours in zip(rows, adjacency):
        component = neighbours
        while (
            expanded := set().union(*[adjacency[j] for j in component])
        ) != component:
            component = expanded
        member_ids = [rows[j][0] for j in component if rows[j][0] is not None]
        yield doc_id, min(member_ids, default=None), len(neighbours) - 1


def mutate_words(text, seed, num_changes):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_banding_meets_target_recall():
    assert LshBanding.for_recall(0.8, 0.9999) == LshBanding(bands=24, rows=5)
    assert LshBanding.for_recall(0.01, 0.99).recall(0.01) >= 0.99
    with pytest.raises(ValueError):
        LshBanding.for_recall(0.8, 1)


def test_band_collisions_match_binomial_mean_and_variance():
    texts = [
        prose(seed, num_words).encode()
        for seed in range(400)
        for num_words in (84, 104)
    ]
    hashes = LshBanding(24, 5).band_hashes(*ngram_hashes(texts, 5))
    collision_counts = (hashes[::2] == hashes[1::2]).sum(axis=1)
    assert collision_counts.mean() == pytest.approx(24 * 0.8**5, rel=0.05)
    assert collision_counts.var() == pytest.approx(24 * 0.8**5 * (1 - 0.8**5), rel=0.25)


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *[(200, leaf) for leaf in range(100, 120)], (7, 7)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long").coalesce(2)
    )
    expected_star = [(node, 100) for node in [*range(101, 120), 200]]
    assert_same_rows(
        components_df, [(node, 0) for node in range(1, 40)] + expected_star
    )


@pytest.mark.parametrize("part_texts", [256, 9])
def test_matches_brute_force_with_skewed_groups_and_edge_cases(spark, part_texts):
    texts = [mutate_words(prose(1, 150), seed, seed % 4) for seed in range(90)]
    texts += [prose(2, num_words) for num_words in (84, 104, 125, 150, 300)]
    texts += [prose(3, 60)] * 30 + [
        prose(3, 60).replace(" ", ", "),
        "two words",
        "Two words!",
    ]
    texts += [prose(4, 200) + f" copy {i}" for i in range(40)]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    classes_df = similarity_classes(documents(spark, rows), part_texts=part_texts)
    assert_same_rows(classes_df, list(brute_force_near_duplicates(rows)))


def test_links_templated_documents_without_pairwise_verification(spark, monkeypatch):
    monkeypatch.setattr("furrow.llm.verification._verify", None)
    rows = [(doc_id, f"{prose(1, 100)} serial {doc_id}") for doc_id in range(3000)]
    classes_df = similarity_classes(documents(spark, rows))
    assert_same_rows(classes_df, [(doc_id, 0, 2999) for doc_id in range(3000)])


def test_deduplication_keeps_one_row_per_class(spark):
    text, other_text = prose(1, 200), prose(2, 50)
    rows = [
        (3, text),
        (3, text),
        (4, mutate_words(text, 0, 1)),
        (3, other_text),
        (None, other_text),
    ]
    rows += [(None, "alone"), (None, "alone"), (8, None), (9, "")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "digest", "key", "class_id", "first_id"
    )
    deduplicated_df = deduplicate_by_similarity(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, text), (3, other_text), (None, "alone"), (8, None)]
    assert_same_rows(deduplicated_df, [(*row, *["mine"] * 6) for row in expected])


def test_empty_table(spark):
    assert similarity_classes(documents(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample_data(spark, small_data):
    rows = (
        jobs.read_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        jobs.near_duplicate_classes(spark, small_data),
        list(brute_force_near_duplicates(rows)),
    )
