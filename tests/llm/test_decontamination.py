"""Test decontamination against a brute-force sliding-window search."""

import random

from hazeline.llm import jobs
from hazeline.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_phrases,
)
from hazeline.llm.postings import PositionalIndex
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    digest,
    tokenize_alphanumeric,
    generate_text,
    sort_canonically,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force(rows, items, window_size):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_alphanumeric(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    for doc_id, text in rows:
        words = tokenize_alphanumeric(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids.update(item_ids_by_ngram[ngram])
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, item_ids - {None})
        ), bool(hit_positions)


def test_hits_and_item_ids_match_brute_force(documents, frame):
    rng = random.Random(0)

    def make_random_text(n_words):
        return " ".join(rng.choices(["A", "b,", "é", "É", "d"], k=n_words))

    items = [(n, make_random_text(rng.randrange(3, 12))) for n in range(12)]
    items += [
        (20, None),
        (21, "?!"),
        (22, "TWICE"),
        (None, "without an id"),
        (100, items[0][1]),
    ]
    rows = [(n, make_random_text(rng.randrange(120))) for n in range(60)]
    rows += [
        (60, f"{generate_text(0, 50_000)} {items[1][1]}"),
        (61, "a " * 5_000),
        *EDGE_CASE_ROWS,
    ]
    items += [(23, "a a a a a a"), items[2]]
    results = find_contamination(
        documents(rows), frame(items, BENCHMARK_SCHEMA), window=5
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in results
    ]
    assert sort_canonically(actual) == sort_canonically(brute_force(rows, items, 5))
    assert all(
        row.n_hit == sum(span.end - span.start for span in row.spans) for row in results
    )


def test_proximity_search_matches_words_within_slack(documents, frame):
    texts = [
        "x one two three four",
        "one two x three four",
        "one two x x x three four",
        "one two",
    ]
    index = PositionalIndex.build(documents(enumerate(texts)))
    phrases_df = frame(
        [(1, ["one", "two", "three", "four"])], "phrase_id long, terms array<string>"
    )
    matches_df = find_phrases(index, phrases_df, slack=2).join(
        index.documents, "row_id"
    )
    positions = matches_df.select("content.doc_id", "start", "shift").collect()
    # Start positions are counted back from "three", the rarest term.
    assert sort_canonically(positions) == [(0, 1, 0), (1, 1, 1)]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(documents, frame):
    leaked_text = generate_text(1, 12)
    docs_df = documents(
        [
            (9_005, f"before {leaked_text.upper()} after"),
            (None, leaked_text),
            *EDGE_CASE_ROWS,
        ]
    )
    clean_df = drop_contaminated(docs_df, frame([(1, leaked_text)], BENCHMARK_SCHEMA))
    assert clean_df.columns == docs_df.columns
    assert sort_canonically(
        clean_df.select("doc_id", "text").collect()
    ) == sort_canonically(EDGE_CASE_ROWS)


def test_empty_tables_return_no_hits(documents, frame):
    assert (
        find_contamination(
            documents([]), frame([(1, "a b")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(documents([(1, "a b")]), frame([], BENCHMARK_SCHEMA))
    assert sort_canonically(result_df.collect()) == [(1, 2, 0, [], [], False, 0)]


def test_contamination_report_matches_brute_force(spark, medium_dir):
    rows = jobs.read(spark, medium_dir, "documents").select("doc_id", "text").collect()
    items = jobs.read(spark, medium_dir, "benchmark").collect()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest(",".join(item_ids)),
            is_contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, is_contaminated in brute_force(
            rows, items, 10
        )
    ]
    actual = jobs.contamination_report(spark, medium_dir).drop("n_near").collect()
    assert sort_canonically(actual) == sort_canonically(expected) and any(
        row.contaminated for row in actual
    )
