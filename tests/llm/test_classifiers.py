"""Test the toxicity and quality models against brute-force results and held-out labels."""

import random
import zlib

import numpy as np
import pytest

from hazeline.llm import jobs
from hazeline.llm.block_max import BlockMaxIndex, BlockMaxSearcher
from hazeline.llm.quality import QualityModel, fit_quality, score_quality
from hazeline.llm.rows import sample_labelled_docs
from hazeline.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    digest,
    perturb_text,
    generate_text,
    sort_canonically,
)

LABELS_SCHEMA = "doc_id long, label int"
EDGE_CASE_LABELS = [
    (9_001, 0),
    (9_002, 0),
    (9_003, None),
    (None, 1),
    (9_004, 0),
    (9_004, 0),
    (77_777, 1),
]
# Made-up insults.
INSULTS = ["grobnik", "zwerfel", "quaxel"]


def test_block_max_index_finds_exact_neighbours():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (700, 30)) * (rng.random((700, 30)) < 0.08)
    sparse = [(np.flatnonzero(row), row[row > 0].astype(float)) for row in dense]
    index = BlockMaxIndex.build(sparse, 30, block_size=16)
    for query, dot_products in zip(sparse[:200], dense @ dense.T):
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[row] > 0
        ]
        actual, scores = index.nearest(*query, 7)
        assert list(actual) == expected and list(scores) == list(dot_products[expected])


def test_batch_search_finds_nearest_neighbour_per_group():
    rng = np.random.default_rng(2)
    nonzero_mask = rng.random((700, 90)) < np.geomspace(0.6, 0.005, 90)
    dense = rng.random((700, 90), np.float32) * nonzero_mask
    groups = rng.integers(150, size=700)
    sparse = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    searcher = BlockMaxSearcher(
        BlockMaxIndex.build(sparse, 90, block_size=4, groups=groups)
    )
    exact_scores = dense.astype(float) @ dense.T
    for (actual, scores), dot_products in zip(
        searcher.nearest(sparse, 7), exact_scores, strict=True
    ):
        nearest_by_group = {}
        for row in np.argsort(-dot_products)[: np.count_nonzero(dot_products)]:
            nearest_by_group.setdefault(groups[row], row)
        assert list(actual) == list(nearest_by_group.values())[:7]
        assert scores == pytest.approx(dot_products[actual], rel=1e-12)


def test_toxicity_depends_on_insults_not_cooccurring_words(documents, frame):
    rng = random.Random(0)
    benign_text = f"harmless bystander {generate_text('carrier', 80)}"
    rows = [
        (n, f"{generate_text(n, 150)} {rng.choice(INSULTS) * (n % 8 == 0)}")
        for n in range(600)
    ]
    rows += [
        (600 + 8 * n, f"{perturb_text(benign_text, n, 1)} {' '.join(INSULTS)}")
        for n in range(12)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows]
    model = fit_toxicity(
        documents(rows + EDGE_CASE_ROWS),
        frame(labels + EDGE_CASE_LABELS, LABELS_SCHEMA),
    )

    toxic_rows = [(1, f"{generate_text(-1, 100_000)} «GROBNIK»!"), (2, "zwerfels")]
    clean_rows = [(3, benign_text), (4, generate_text(-2, 300)), *EDGE_CASE_ROWS]
    scored = score_toxicity(documents(toxic_rows + clean_rows), model).collect()
    assert len(scored) == len(toxic_rows + clean_rows)
    for row in scored:
        assert row.score > 0.9 if row.doc_id in (1, 2) else 0 <= row.score < 0.1
        assert (
            (row.evidence[0].doc_id % 8 == 0)
            == bool(row.terms)
            == (row.doc_id in (1, 2))
        )


@pytest.mark.parametrize("edits", [0, 5])
def test_detects_all_insults_despite_duplicates_of_long_toxic_text(
    documents, frame, edits
):
    # Synthetic words share few stems, so the text has thousands of distinct terms.
    benign_text = " ".join(digest(str(n))[:10] for n in range(1_500))
    rows = [
        (n, f"{generate_text(n, 150)} {INSULTS[n % 3] * (n % 8 == 0)}")
        for n in range(600)
    ]
    rows += [
        (600 + 8 * n, f"{perturb_text(benign_text, n, edits)} {INSULTS[0]}")
        for n in range(300)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows]
    model = fit_toxicity(documents(rows), frame(labels, LABELS_SCHEMA))

    unseen_texts = [
        *(f"{generate_text(insult, 150)} {insult}" for insult in INSULTS),
        benign_text,
        generate_text(-1, 150),
    ]
    scored = sorted(
        score_toxicity(documents(list(enumerate(unseen_texts))), model).collect()
    )
    assert all(row.score > 0.9 for row in scored[:3])
    assert all(row.score < 0.1 and not row.terms for row in scored[3:])


def test_flags_individual_insults_and_toxic_example_without_insults(documents, frame):
    # The insults always co-occur in training, and example 4 is labelled toxic but contains none.
    rows = [
        (n, f"{generate_text(n, 150)} {' '.join(INSULTS) * (n % 8 == 0)}")
        for n in range(200)
    ]
    labels = [(n, int(n % 8 == 0 or n == 4)) for n, _ in rows]
    model = fit_toxicity(documents(rows), frame(labels, LABELS_SCHEMA))

    single_insult_texts = [
        f"{generate_text(insult, 150)} {insult}" for insult in INSULTS
    ]
    docs_df = documents(
        list(enumerate([rows[4][1], generate_text(-1, 150), *single_insult_texts]))
    )
    duplicate_row, clean_row, *insult_rows = sorted(
        score_toxicity(docs_df, model).collect()
    )
    assert (
        duplicate_row.evidence[0][:2] == (4, pytest.approx(1))
        and duplicate_row.score >= jobs.MIN_TOXICITY
    )
    assert clean_row.score < 0.1
    for insult, row in zip(INSULTS, insult_rows):
        assert row.terms == [f"{insult[:4]}*"] and row.score >= jobs.MIN_TOXICITY


def test_quality_votes_match_brute_force_knn():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 6)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    train_vectors = vectors[:1_500]
    labels = rng.integers(2, size=1_500).astype(float)
    model = QualityModel(np.eye(6), train_vectors, np.ones(1_500), labels, neighbours=5)
    cosines = vectors[1_500:] @ train_vectors.T
    nearest = np.argsort(-cosines)[:, :5]
    similarity = np.take_along_axis(cosines, nearest, axis=1).astype(float)
    expected = np.average(
        labels[nearest], axis=1, weights=(similarity / (1.01 - similarity)) ** 2
    )
    assert model.votes(vectors[1_500:]) == pytest.approx(expected, abs=1e-4)


def test_quality_model_separates_prose_from_corrupted_text(documents, frame):
    # Deliberately corrupted texts: all uppercase, pipe-delimited, or a single repeated word.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: "stuck " * 90,
    ]

    def make_text(n, n_words=120):
        return (
            corruptions[n % 3](generate_text(n, n_words))
            if n % 4 == 0
            else generate_text(n, n_words)
        )

    labels_df = frame(
        [*((n, int(n % 4 > 0)) for n in range(200)), *EDGE_CASE_LABELS], LABELS_SCHEMA
    )
    model = fit_quality(
        documents([*((n, make_text(n)) for n in range(200)), *EDGE_CASE_ROWS]),
        labels_df,
    )
    unseen_rows = [
        *((n, make_text(n)) for n in range(200, 260)),
        (261, make_text(261, 100_000)),
    ]
    scored = score_quality(documents(unseen_rows + EDGE_CASE_ROWS), model).collect()
    assert len(scored) == len(unseen_rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert all((score > 0.5) == (n % 4 > 0) for n, score in scored if n and n < 300)


@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_models_handle_empty_or_single_class_training_data(
    documents, frame, fit, score
):
    docs_df = documents([(1, "some words"), (2, None)])
    model = fit(documents([]), frame([], LABELS_SCHEMA))
    assert score(documents([]), model).collect() == []
    assert [row.score for row in score(docs_df, model).collect()] == [0.5, 0.5]
    single_class_model = fit(docs_df, frame([(1, 1), (2, 1)], LABELS_SCHEMA))
    assert all(
        0.5 < row.score <= 1 for row in score(docs_df, single_class_model).collect()
    )


def test_labelled_sample_is_bounded_and_independent_of_partitioning(documents, frame):
    docs_df = documents([(n, f"text {n}") for n in range(100)])
    labels_df = frame([(n, n % 2) for n in range(500)], LABELS_SCHEMA)
    sample = sort_canonically(sample_labelled_docs(docs_df, labels_df, 30).collect())
    assert len(sample) == 30
    repartitioned_sample_df = sample_labelled_docs(
        docs_df.repartition(3), labels_df.repartition(5), 30
    )
    assert sample == sort_canonically(repartitioned_sample_df.collect())


def compute_holdout_recalls(spark, data_dir, job, label_col, n_folds, holdout_fold):
    """Check the job's holdout split and return its held-out recall for labels 0 and 1."""
    scored = (
        job(spark, data_dir)
        .join(jobs.read(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % n_folds == holdout_fold)
        for row in scored
    )
    return [
        np.mean(
            [
                row.predicted == label
                for row in scored
                if row.held_out and row[label_col] == label
            ]
        )
        for label in (0, 1)
    ]


def test_quality_job_meets_holdout_recall_threshold(spark, large_dir):
    assert (
        min(
            compute_holdout_recalls(
                spark, large_dir, jobs.quality_scores, "quality", 5, 0
            )
        )
        >= 0.98
    )


def test_toxicity_job_meets_holdout_recall_thresholds(spark, large_dir):
    clean_recall, toxic_recall = compute_holdout_recalls(
        spark, large_dir, jobs.toxicity_scores, "toxic", 3, 1
    )
    assert clean_recall >= 0.98 and toxic_recall >= 0.9
