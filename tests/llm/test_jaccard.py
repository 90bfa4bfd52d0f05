"""Test the Jaccard join against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import duckdb
import numpy as np
import pytest

from hazeline.llm import jaccard, jobs, jobs_sql, tiles
from hazeline.llm.components import connected_components
from hazeline.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    perturb_text,
    generate_text,
    tokenize_whitespace,
    sort_canonically,
)
from tests.support import assert_same_rows


def brute_force(rows, width, threshold):
    shingles = []
    for _, text in rows:
        words = tokenize_whitespace(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles.append({tuple(words[start : start + width]) for start in starts})
    components = [{row} for row in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in itertools.combinations(range(len(rows)), 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= Fraction(threshold) * len(
            shingles[a] | shingles[b]
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for row in (merged := components[a] | components[b]):
                components[row] = merged
    component_ids = [
        min({rows[row][0] for row in component} - {None}, default=None)
        for component in components
    ]
    return sort_canonically(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingles),
            component_ids,
            link_counts,
        )
    )


def make_mixed_corpus():
    rng = random.Random(1)
    shared_prefix = generate_text("shared", 70)
    texts = []
    for cluster in range(25):
        text = generate_text(cluster, rng.choice([2, 5, 9, 30, 60, 150, 400]))
        texts += [
            perturb_text(text, variant, rng.randrange(5))
            for variant in range(rng.randrange(1, 14))
        ]
    texts += [f"{shared_prefix} {generate_text(f'tail{n}', n)}" for n in range(40)]
    source_words = generate_text("drift", 400).split()
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        texts[0].upper(),
        texts[30],
        texts[30],
        "a row without an id",
        generate_text("long", 60_000),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("width", "similarity", "slice_sets"), [(4, "0.85", 7), (2, "0.5", 256)]
)
def test_links_and_components_match_brute_force(
    documents, width, similarity, slice_sets
):
    rows = make_mixed_corpus()
    settings = {
        "width": width,
        "similarity": float(similarity),
        "slice_sets": slice_sets,
    }
    result_df = jaccard_join(documents(rows), count_links=True, **settings)
    assert sort_canonically(result_df.collect()) == brute_force(rows, width, similarity)


def test_components_match_brute_force_with_one_set_per_slice(documents):
    rows = make_mixed_corpus()
    result_df = jaccard_join(documents(rows), width=4, similarity=0.85, slice_sets=1)
    assert sort_canonically(result_df.collect()) == sort_canonically(
        row[:3] for row in brute_force(rows, 4, "0.85")
    )


@pytest.mark.parametrize(
    ("own_words", "components", "tiles_per_set"), [(1, 1, 3), (20, 2_000, 0)]
)
def test_join_scales_linearly_for_pages_sharing_a_template(
    spark, documents, monkeypatch, own_words, components, tiles_per_set
):
    tile_row_count = spark.sparkContext.accumulator(0)

    def count_and_link_tile(tile, *args):
        tile_row_count.add(len(tile))
        return tiles.link_tile(tile, *args)

    monkeypatch.setattr(jaccard, "link_tile", count_and_link_tile)
    suffixes = (" ".join(f"{n}-{i}" for i in range(own_words)) for n in range(2_000))
    pages_df = documents(
        enumerate(f"{generate_text('template', 120)} {suffix}" for suffix in suffixes)
    )
    results = jaccard_join(pages_df, slice_sets=20).collect()
    assert len({row.component_id for row in results}) == components
    assert 2_000 - components <= tile_row_count.value <= 2_000 * tiles_per_set


def test_similarity_threshold_is_inclusive(documents):
    words = [f"w{n}" for n in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    result_df = jaccard_join(
        documents(rows), width=1, similarity=0.85, count_links=True
    )
    assert sort_canonically(result_df.collect()) == [
        (1, 20, 1, 1),
        (2, 17, 1, 1),
        (3, 16, 3, 0),
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(documents):
    text = generate_text(1, 200)
    expected_rows = [
        (3, perturb_text(text, 1, 1)),
        (8, generate_text(2, 9)),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents([(7, text), (None, text), *expected_rows])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_canonically(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sort_canonically(set(expected_rows))


def test_empty_table_returns_no_links(documents):
    assert jaccard_join(documents([])).collect() == []


def test_bitmap_signatures_bound_overlap_and_prune_disjoint_sets():
    hashes = np.random.default_rng(0).integers(0, 2**63, 2_000).astype(np.uint64)
    hash_sets = [np.sort(hashes[start : start + 300]) for start in range(0, 1_700, 10)]
    signatures = tiles.build_bitmap_signatures(hash_sets)
    bounds = tiles.compute_overlap_bounds(signatures[0], signatures, 600)
    assert (bounds >= tiles.compute_intersection_sizes(hash_sets[0], hash_sets)).all()
    assert bounds[0] == 300 and bounds[30:].max() < 150


def test_long_shuffled_path_forms_one_component(frame):
    nodes = random.Random(0).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in itertools.pairwise(nodes)]
    roots_df = connected_components(
        frame([*edges, (501, 500)], "node long, parent long")
    )
    assert dict(roots_df.collect()) == {**dict.fromkeys(range(1, 200), 0), 501: 500}


def test_similar_documents_counts_all_links(spark, documents, tmp_path):
    rows = [(n, f"{generate_text('template', 120)} number{n % 5}") for n in range(6)]
    rows += [(6, generate_text("apart", 120)), (7, None)]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = sorted(jobs.similar_documents(spark, str(tmp_path)).collect())
    assert [row.n_links for row in results] == [5, 5, 5, 5, 5, 5, 0, 0]


def test_similar_documents_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.sql(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        expected = connection.sql(jobs_sql.JACCARD_COMPONENTS_SQL).to_arrow_table()
    assert_same_rows(jobs.similar_documents(spark, small_dir), expected)
