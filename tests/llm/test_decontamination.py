"""Test that retrieval matches exhaustive scoring and that only true overlaps are flagged as benchmark leaks."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    create_corpus_df,
    read_archive_documents,
    make_edge_case_rows,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal, create_df, collect_rows, get_sample_archive
from wardlake.llm import queries
from wardlake.llm.arrays import mix64, counts_to_offsets
from wardlake.llm.bm25 import Bm25Index
from wardlake.llm.decontamination import (
    LeakRules,
    build_contamination_report,
    drop_contaminated,
    find_leaks,
    split_answers,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


def flatten_and_hash(texts):
    return mix64(
        np.array([word for text in texts for word in text], np.uint64)
    ), counts_to_offsets(list(map(len, texts)))


def reference_leaks(rows, items, rules):
    """Yield leaks by checking every benchmark item against every document, with no retrieval step."""

    def count_covered_words(part, text):
        ngram_size = min(rules.gram_words, len(part))
        starts = [
            start
            for start in range(len(part) - ngram_size + 1)
            if f" {' '.join(part[start : start + ngram_size])} " in text
        ]
        return len({start + offset for start in starts for offset in range(ngram_size)})

    normalized_docs = [
        (doc_id, f" {' '.join(words_of(text))} ") for doc_id, text in rows
    ]
    for item_id, *question_and_answer in items:
        parts = list(map(words_of, question_and_answer))
        num_words = sum(map(len, parts))
        for doc_id, text in normalized_docs if num_words >= rules.gram_words else ():
            counts = [count_covered_words(part, text) for part in parts]
            overlaps = [
                count / len(part) if part else None
                for count, part in zip(counts, parts)
            ]
            if (
                sum(counts) >= min(rules.min_words, num_words)
                and max(filter(None, overlaps)) >= rules.min_overlap
            ):
                yield doc_id, item_id, *overlaps


@pytest.mark.parametrize(
    ("threshold", "block_postings"), [(0.153, 1), (0.403, 4), (0.803, 64)]
)
def test_block_max_wand_matches_exhaustive_scoring(threshold, block_postings):
    rng = Random(0)
    texts = [
        rng.choices(range(1, 400), [1 / rank for rank in range(1, 400)], k=n % 40)
        for n in range(500)
    ]
    entries, query_texts = texts[:300], texts[250:]
    doc_freq = Counter(word for entry in entries for word in set(entry))
    avg_length = sum(map(len, entries)) / 300
    expected = {}
    for entry_id, entry in enumerate(entries):
        weights = {
            word: math.log(301 / (doc_freq[word] + 0.5))
            * term_freq
            / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / avg_length))
            for word, term_freq in Counter(entry).items()
        }
        for query_id, words in enumerate(query_texts):
            score = sum(weights.get(word, 0) for word in set(words)) / (
                sum(weights.values()) or 1
            )
            if score >= threshold:
                expected[query_id, entry_id] = score

    words, offsets = flatten_and_hash(query_texts)
    index = Bm25Index(
        *flatten_and_hash(entries), threshold, block_postings=block_postings
    )
    hits = index.search(words, offsets[:-1], offsets[1:])
    assert len(hits.scores) == len(expected) > 40
    assert dict(zip(zip(hits.queries, hits.entries), hits.scores)) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("rules", [LeakRules(), LeakRules(max_index_bytes=8000)])
def test_finds_leaks_at_any_offset_and_ignores_shuffled_words(spark, rules):
    items = [
        (item_id, generate_text(item_id, 30), generate_text(-item_id - 500, 10))
        for item_id in range(40)
    ]
    items += [
        (40, generate_text(40, 300), None),
        (41, "Yes?", "No."),
        (None, None, None),
        items[0],
    ]
    question, answer = items[0][1:]
    scrambled = " ".join(sorted(f"{question} {answer}".split()))
    rows = [
        (
            offset,
            f"{generate_text(900, offset)} {question.upper()}?\n{answer}. {generate_text(901, 70)}",
        )
        for offset in range(0, 200, 7)
    ]
    rows += [
        (300, f"{generate_text(902, 50)} {question}"),
        (301, scrambled),
        (302, generate_text(40, 225)),
        (303, "Yes? No."),
    ]
    leaks_df = find_leaks(
        create_corpus_df(spark, [*rows, *make_edge_case_rows()]),
        create_df(spark, ITEM_SCHEMA, items),
        rules,
    )
    full_matches = [(offset, 0, 1.0, 1.0) for offset in range(0, 200, 7)]
    assert_rows_equal(
        leaks_df.drop("score"),
        [*full_matches, (300, 0, 1.0, 0.0), (302, 40, 0.75, None)],
    )


def test_finds_short_question_or_answer_without_rest_of_item(spark):
    items = [
        (0, generate_text(0, 9), generate_text(1, 50)),
        (1, generate_text(2, 50), generate_text(3, 9)),
    ]
    rows = [
        (
            seed,
            f"{generate_text(900, 100)} {generate_text(seed, 9)} {generate_text(901, 100)}",
        )
        for seed in (0, 3)
    ]
    expected = [(0, 0, 1.0, 0.0), (3, 1, 0.0, 1.0)]
    assert list(reference_leaks(rows, items, LeakRules())) == expected
    assert_rows_equal(
        find_leaks(
            create_corpus_df(spark, rows), create_df(spark, ITEM_SCHEMA, items)
        ).drop("score"),
        expected,
    )


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(min_overlap=0.3, min_words=2, gram_words=5)]
)
def test_retrieval_matches_brute_force_verification(spark, rules):
    rng = Random(0)
    vocabulary = generate_text(0, 60).split()

    def sample_text(num_words):
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 61)], k=num_words)
        )

    def sample_excerpt(part):
        start = rng.randrange(len(words := part.split()) // 2 + 1)
        return " ".join(words[start : start + rng.choice([4, 5, 8, 40])])

    lengths = [0, 1, 2, 3, 4, 7, 16, 150]
    items = [
        (item_id, sample_text(lengths[item_id // 8]), sample_text(lengths[item_id % 8]))
        for item_id in range(64)
    ]
    excerpts_by_doc = [
        [sample_excerpt(part) for part in parts * 2] for _, *parts in items * 2
    ]
    rows = list(
        enumerate(
            f" {sample_text(rng.choice([0, 3, 200]))} ".join(excerpts)
            for excerpts in excerpts_by_doc
        )
    )
    expected = list(reference_leaks(rows, items, rules))
    assert len(expected) > 80
    assert_rows_equal(
        find_leaks(
            create_corpus_df(spark, rows), create_df(spark, ITEM_SCHEMA, items), rules
        ).drop("score"),
        expected,
    )


def test_partial_match_scores_are_independent_of_index_sharding(spark):
    items = [
        (
            n,
            f"{generate_text(100 + n % 3, 10)} {generate_text(n, 10 + n)}",
            generate_text(200 + n, 6),
        )
        for n in range(12)
    ]
    docs = create_corpus_df(
        spark, [(n, " ".join(question.split()[:18])) for n, question, _ in items]
    )
    items = create_df(spark, ITEM_SCHEMA, [*items, (None, None, None)])
    unsharded_scores, sharded_scores = (
        dict(
            collect_rows(
                find_leaks(docs, items, rules)
                .filter("doc_id = item_id")
                .select("doc_id", "score")
            )
        )
        for rules in (LeakRules(), LeakRules(max_index_bytes=400))
    )
    assert (
        len(unsharded_scores) == 12
        and max(unsharded_scores.values()) < 1
        and sharded_scores == pytest.approx(unsharded_scores)
    )


def test_contamination_is_checked_per_row_regardless_of_id(spark):
    item_text = generate_text(0, 20)
    clean_rows = [(1, "harmless"), *make_edge_case_rows()]
    docs = create_corpus_df(
        spark,
        [
            (1, item_text),
            (None, item_text),
            (2, item_text),
            (2, item_text),
            *clean_rows,
        ],
    )
    items_df = create_df(spark, ITEM_SCHEMA, [(7, item_text, "")])
    assert_rows_equal(
        drop_contaminated(docs, items_df),
        collect_rows(create_corpus_df(spark, clean_rows)),
    )
    flagged_df = build_contamination_report(docs, items_df).filter("contaminated")
    assert_rows_equal(
        flagged_df.select("doc_id", "n_items"), [(1, 1), (None, 1), (2, 1)]
    )
    assert (
        find_leaks(docs, items_df.limit(0)).isEmpty()
        and build_contamination_report(docs.limit(0), items_df).isEmpty()
    )


def test_split_answers_uses_last_sentence_as_answer(spark):
    texts = ["A b. What is 1.5 + 1? 2.5.\n", "only one", None]
    items_df = split_answers(
        create_df(spark, "item_id long, text string", enumerate(texts))
    )
    assert_rows_equal(
        items_df,
        [(0, "A b. What is 1.5 + 1? ", "2.5."), (1, "only one", ""), (2, "", "")],
    )


def test_flags_only_contaminated_documents_in_sample_archive(spark):
    archive_dir = get_sample_archive("sf0.01")
    items = [
        " ".join(words_of(text))
        for text in pq.read_table(f"{archive_dir}/benchmark.parquet")[
            "text"
        ].to_pylist()
    ]
    normalized_docs = [
        (doc_id, " ".join(words_of(text)))
        for doc_id, text in read_archive_documents(archive_dir)
    ]
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in normalized_docs
    ]
    assert_rows_equal(
        queries.benchmark_contamination(spark, archive_dir).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
