"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from ebbtide.llm import jaccard_join, queries
from ebbtide.llm.components import connected_components
from ebbtide.llm.jaccard_join import (
    JoinSettings,
    choose_size_boundary,
    add_link_counts,
    find_similar_pairs,
    find_similarity_components,
)
from tests.comparison import assert_same_rows, collect_as_dict
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_edge_case_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.samples import make_df


def generate_near_duplicate_texts() -> dict[int, str]:
    """Generate overlapping windows, prefixes, near-threshold edits and texts with a shared passage."""
    words = generate_text(1, 150).split()
    shared_passage = generate_text(2, 60)
    texts = [" ".join(words[start : start + 40]) for start in range(0, 100, 4)]
    texts += [
        " ".join(generate_text(3, 30).split()[:length]) for length in range(3, 31)
    ]
    texts += [
        replace_random_words(generate_text(4, 100), seed, seed % 5)
        for seed in range(60)
    ]
    texts += [
        f"{generate_text(100 + seed, seed)} {shared_passage}" for seed in range(30)
    ]
    texts += [
        generate_text(5, 50).upper(),
        generate_text(5, 50),
        generate_text(5, 50).replace(" ", "\n"),
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


def expected_components(texts: dict[int, str]) -> list[tuple]:
    shingle_sets = {
        doc_id: brute_force.shingles(text) for doc_id, text in texts.items()
    }
    roots = brute_force.components(shingle_sets, brute_force.links(shingle_sets))
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    ]


def test_components_match_brute_force_with_small_tiles(spark):
    texts = generate_near_duplicate_texts()
    components_df = find_similarity_components(
        make_documents_df(spark, texts.items()), JoinSettings(tile_shingles=900)
    )
    assert_same_rows(components_df, expected_components(texts))


@pytest.mark.parametrize(
    ("boundary", "width", "percent"), [(0, 5, 75), (20, 5, 75), (999, 3, 60)]
)
def test_finds_all_pairs_regardless_of_size_boundary(spark, boundary, width, percent):
    texts = generate_near_duplicate_texts()
    settings = JoinSettings(width, percent, boundary, tile_shingles=2000)
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(spark, texts.items()), settings
    )
    shingle_sets = {
        doc_id: brute_force.shingles(text, width) for doc_id, text in texts.items()
    }
    first_id_by_set = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    distinct_sets = {
        doc_id: shingle_sets[doc_id] for doc_id in first_id_by_set.values()
    }
    assert_same_rows(pairs_df, brute_force.links(distinct_sets, percent))
    assert_same_rows(
        members_df,
        [
            (doc_id, len(shingles), first_id_by_set[shingles])
            for doc_id, shingles in shingle_sets.items()
        ],
    )


def test_large_near_duplicate_cluster_skips_tiled_comparison(spark, monkeypatch):
    monkeypatch.delattr(jaccard_join, "_compare_in_tiles")
    rows = [
        (seed, replace_random_words(generate_text(1, 120), seed, seed % 2))
        for seed in range(4000)
    ]
    components_df = find_similarity_components(make_documents_df(spark, rows))
    assert_same_rows(components_df.groupBy("component_id").count(), [(0, 4000)])


def test_per_row_link_counts_include_exact_duplicates(spark):
    short_text = "a b c d e f g"
    medium_text = "a b c d e f g h"
    long_text = "a b c d e f g h i"
    rows = [
        (1, short_text),
        (2, short_text),
        (3, medium_text),
        (4, long_text),
        (5, "alone"),
        (6, ""),
        (None, short_text),
    ]
    link_counts_df = add_link_counts(
        *find_similar_pairs(make_documents_df(spark, [*rows, (7, "")]))
    )
    expected = {1: 2, 2: 2, 3: 3, 4: 1, 5: 0, 6: 0, 7: 0, None: 0}
    assert collect_as_dict(link_counts_df, "doc_id", "n_links") == expected


def test_query_matches_reference_on_sample_documents(spark, small_dir):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(small_dir)}
    assert_same_rows(
        queries.near_duplicate_components(spark, small_dir), expected_components(texts)
    )


def test_handles_edge_cases_and_similarity_exactly_at_threshold(spark):
    extra_rows = [(20, "a b c d e f g"), (21, "a b c d e f g h"), (22, "a b c d e f")]
    extra_rows += [
        (23, replace_random_words(dict(EDGE_CASE_ROWS)[6], 0, 100)),
        (None, "two words"),
    ]
    roots = {5: 4, 9: 8, 21: 20, 23: 6}
    assert_same_rows(
        find_similarity_components(make_edge_case_documents_df(spark, *extra_rows)),
        [
            (doc_id, len(brute_force.shingles(text)), roots.get(doc_id, doc_id))
            for doc_id, text in EDGE_CASE_ROWS + extra_rows
        ],
    )


def test_size_boundary_is_cost_crossover_between_subsets_and_posting_lists(spark):
    def compute_boundary(frequency):
        rows = [
            (size, list(range(size)), [frequency] * size) for size in (8, 20, 40, 400)
        ]
        schema = "size long, shingles array<long>, frequencies array<int>"
        return choose_size_boundary(make_df(spark, schema, rows), 75)

    # The four sizes have prefixes of 3, 6, 11 and 101 shingles, versus 6, 21, 66 and 5,151 subsets.
    assert [compute_boundary(frequency) for frequency in (2, 3, 4, 10**6)] == [
        0,
        8,
        20,
        20,
    ]


def test_contracts_graph_too_large_for_one_task(spark):
    nodes = random.Random(1).sample(range(-50, 50), 60)
    edges = [*zip(nodes[:24], nodes[1:25]), *[(nodes[30], node) for node in nodes[30:]]]
    roots = brute_force.components(nodes, edges)
    components_df = connected_components(
        make_df(spark, "a long, b long", edges), task_links=10
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


def test_rejects_threshold_too_low_for_subset_join():
    with pytest.raises(ValueError, match="above 50"):
        JoinSettings(percent=50)
