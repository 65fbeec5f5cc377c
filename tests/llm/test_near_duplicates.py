"""Test that the LSH forest similarity join matches a brute-force pairwise comparison of shingle sets."""

from collections import Counter
from itertools import combinations
from random import Random

from tests.llm.support import (
    VOCABULARY,
    create_corpus_df,
    read_archive_documents,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal, collect_rows, get_sample_archive
from wardlake.llm import near_duplicates, queries
from wardlake.llm.minhash import LshForest
from wardlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_similar_pairs,
    compute_similarity_classes,
)


def reference_shingles(text):
    words = words_of(text)
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)} or {
        tuple(words) or text or ""
    }


def reference_similarity_classes(rows):
    shingle_sets = {
        doc_id: set(map(hash, reference_shingles(text)))
        for doc_id, text in rows
        if doc_id is not None
    }
    class_ids, degrees = {doc_id: doc_id for doc_id in shingle_sets}, Counter()
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        intersection_size = len(left & right)
        if intersection_size / (len(left) + len(right) - intersection_size) >= 0.8:
            degrees.update((left_id, right_id))
            min_id, max_id = sorted((class_ids[left_id], class_ids[right_id]))
            if min_id != max_id:
                class_ids = {
                    doc_id: min_id if class_id == max_id else class_id
                    for doc_id, class_id in class_ids.items()
                }
    return [
        (doc_id, class_id, degrees[doc_id]) for doc_id, class_id in class_ids.items()
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


def test_classes_match_brute_force_for_dense_clusters_chains_and_edge_cases(spark):
    chain_words = generate_text(1, 400).split()
    texts = [
        *[
            apply_random_edits(generate_text(0, 150), seed, seed % 5)
            for seed in range(120)
        ],
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)],
        *[
            f"{generate_text(2, 40)} {generate_text(seed, 12)}"
            for seed in range(10, 60)
        ],
        *["Two words", "two, WORDS!", "?", "?", "!"],
    ]
    rows = [
        *zip(Random(0).sample(range(-400, 400), len(texts)), texts),
        *make_edge_case_rows(),
    ]
    assert_rows_equal(
        compute_similarity_classes(create_corpus_df(spark, rows), block_sets=16),
        reference_similarity_classes(rows),
    )


def test_pairs_distinct_shingle_sets_at_or_above_threshold(spark):
    words = generate_text(0, 104).split()
    rows = [(num_words, " ".join(words[:num_words])) for num_words in (83, 84, 104)]
    pairs_df, members_df = find_similar_pairs(
        create_corpus_df(spark, [*rows, (200, rows[2][1].upper())])
    )
    assert_rows_equal(pairs_df, [(83, 84, 79 / 80), (84, 104, 0.8)])
    assert_rows_equal(members_df, [(83, 83), (84, 84), (104, 104), (200, 104)])


def test_deduplication_keeps_one_unmodified_row_per_class(spark):
    text = generate_text(0, 200)
    rows = [
        (3, text),
        (3, text),
        (7, apply_random_edits(text, 0, 1)),
        (None, text),
        (9, None),
        (10, ""),
        (11, "a"),
        (11, "b"),
    ]
    docs = create_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and set(
        collect_rows(deduplicated_df)
    ) < set(collect_rows(docs))
    assert_rows_equal(deduplicated_df.select("doc_id"), [(3,), (None,), (9,), (11,)])


def test_deduplicates_dense_cluster_without_all_pairs_comparison(spark, monkeypatch):
    """The cluster spans 60 blocks, so an all-pairs comparison would replicate each text to 60 tiles."""
    base_text = generate_text(0, 200)
    variants = [
        apply_random_edits(base_text, seed, num_edits)
        for seed in range(4)
        for num_edits in (1, 5, 8)
    ]
    rows = list(
        enumerate(
            [
                *variants[::-1],
                apply_random_edits(base_text, 4, 9),
                *(apply_random_edits(base_text, seed, 1) for seed in range(10, 970)),
            ]
        )
    )
    tile_counts = []
    original_in_tiles = near_duplicates._LshSearch.in_tiles

    def spy_in_tiles(search, assignments_df, *args):
        tile_counts.extend(
            len(others) for (others,) in collect_rows(assignments_df.select("others"))
        )
        return original_in_tiles(search, assignments_df, *args)

    monkeypatch.setattr(near_duplicates._LshSearch, "in_tiles", spy_in_tiles)
    deduplicated_df = drop_near_duplicates(create_corpus_df(spark, rows), block_sets=16)
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        {(class_id,) for _, class_id, _ in reference_similarity_classes(rows)},
    )
    assert sum(tile_counts) < 10 * len(rows)


def test_prefix_shortens_until_theoretical_and_measured_recall_meet_target():
    assert [
        LshForest(recall=recall).prefix_length({}) for recall in (0.99, 0.99999)
    ] == [7, 6]
    assert LshForest(threshold=0.5, recall=0.99).prefix_length({}) == 3
    assert LshForest(recall=0.99).prefix_length({7: 960, 5: 35, 2: 5}) == 5


def test_empty_input_returns_no_rows(spark):
    assert compute_similarity_classes(create_corpus_df(spark, [])).isEmpty()


def test_classes_match_brute_force_on_sample_archive(spark):
    archive_dir = get_sample_archive("sf0.001")
    assert_rows_equal(
        queries.near_duplicate_classes(spark, archive_dir),
        reference_similarity_classes(read_archive_documents(archive_dir)),
    )
