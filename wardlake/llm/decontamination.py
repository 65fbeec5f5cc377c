"""Detect and remove training documents that contain benchmark items.

Questions and answers are indexed as separate entries (see ``bm25``) with word n-grams as terms. Each full
document is run as a query, and the retrieved candidates are verified word by word. An entry's threshold is the
minimum score of a verified match, so the result equals a brute-force check of every item in every document.
Unigrams would give no useful threshold, since half of a question may consist of stop words.

The index is broadcast, so searching it does not shuffle document text. Benchmarks larger than
``max_index_bytes`` are sharded into several indexes, with one pass over the documents per shard. All shards
weight terms using statistics from the full benchmark, so sharding does not affect scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.arrays import distinct, counts_to_offsets
from wardlake.llm.bm25 import Bm25Index, CollectionStats
from wardlake.llm.tasks import (
    Columns,
    select_id_and_text,
    map_partitions,
    map_texts,
    sanitize_text,
)
from wardlake.llm.words import HashedWords, hash_ngrams
from wardlake.sources.scratch import pin

_LEAK_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for deciding that a document contains a benchmark item.

    Matching n-grams of ``gram_words`` words must cover at least ``min_overlap`` of the question or the answer,
    and at least ``min_words`` words of the item (all of them, if it is shorter). Items with fewer than
    ``gram_words`` words are ignored because their matches are indistinguishable from chance.
    """

    min_overlap: float = 0.5
    min_words: int = 8
    gram_words: int = 4
    max_index_bytes: int = 8 * 2**20


def split_answers(benchmark_df: DataFrame) -> DataFrame:
    """Split each benchmark item's ``text``, returning ``item_id``, ``question`` and ``answer`` columns.

    The last sentence or line is the answer. If the text has only one, the answer is empty.
    """
    text = F.btrim(sanitize_text(), F.lit(" \t\r\n"))
    question = F.coalesce(F.regexp_substr(text, F.lit(r"(?s)^.*(?:[.?!:]\s|\n)")), text)
    answer = F.substr(text, F.length(question) + 1)
    return benchmark_df.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def find_leaks(
    docs_df: DataFrame, items_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document row and matched item: ``doc_id``, ``item_id``, the best retrieved part's ``score``,
    and the coverage ratios ``question_overlap`` and ``answer_overlap`` (null for a part with no words).

    Null texts, questions and answers are treated as empty, null ids are preserved, items are deduplicated,
    and other columns are ignored. The result is empty if either input is empty.
    """
    sc = docs_df.sparkSession.sparkContext
    items_df = items_df.select(
        F.col("item_id").cast("long"),
        sanitize_text("question"),
        sanitize_text("answer"),
    ).distinct()
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length("question") + F.octet_length("answer") + 8)
        ).first()[0]
        or 1
    )
    num_shards = -(-total_bytes // rules.max_index_bytes)
    items_df = items_df.withColumn(
        "shard", F.pmod(F.xxhash64(*items_df.columns), F.lit(num_shards))
    )
    shard_stats = (
        _iter_collection_stats(items_df, num_shards, rules)
        if num_shards > 1
        else [None]
    )

    def search_shard(shard: int, collection: CollectionStats | None) -> DataFrame:
        shard_df = items_df.filter(F.col("shard") == shard).drop("shard")
        broadcast_index = sc.broadcast(
            _ItemIndex(shard_df.collect(), rules, collection)
        )
        return map_texts(
            select_id_and_text(docs_df),
            lambda batch: broadcast_index.value.leaks(batch),
            _LEAK_SCHEMA,
        )

    return reduce(DataFrame.union, map(search_shard, range(num_shards), shard_stats))


def build_contamination_report(
    docs_df: DataFrame, items_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return a ``contaminated`` flag, the matched item count, and the maximum score and overlaps per ``doc_id``."""
    metric_columns = ("score", "question_overlap", "answer_overlap")
    doc_ids_df = docs_df.select(F.col("doc_id").cast("long"))
    return (
        doc_ids_df.unionByName(
            find_leaks(docs_df, items_df, rules).distinct(), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(
            (F.count("score") > 0).alias("contaminated"),
            F.count("score").alias("n_items"),
            *(
                F.coalesce(F.max(name), F.lit(0.0)).alias(name)
                for name in metric_columns
            ),
        )
    )


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows that contain a benchmark item, keeping all columns. Rows sharing an id are checked independently."""
    fingerprint = F.xxhash64(docs_df["doc_id"], docs_df["text"])
    leaks_df = find_leaks(
        docs_df.select(fingerprint.alias("doc_id"), "text"), items_df, rules
    )
    contaminated_df = pin(
        leaks_df.select(F.col("doc_id").alias("fingerprint")).distinct()
    )
    return docs_df.join(
        contaminated_df, fingerprint == contaminated_df["fingerprint"], "left_anti"
    )


def _iter_collection_stats(
    items_df: DataFrame, num_shards: int, rules: LeakRules
) -> Iterator[CollectionStats]:
    """Yield benchmark-wide statistics for each shard, restricted to that shard's terms."""

    def extract_entry_terms(batch: pa.RecordBatch) -> Columns:
        entries = _IndexEntries(
            _tokenize_item_parts(
                zip(batch["question"].to_pylist(), batch["answer"].to_pylist())
            ),
            rules,
        )
        terms = [
            distinct(entries.terms[start:end]).view(np.int64)
            for start, end in pairwise(entries.offsets)
        ]
        return batch["shard"].to_numpy()[entries.items], np.diff(entries.offsets), terms

    entries_df = map_partitions(
        items_df,
        lambda batches: map(extract_entry_terms, batches),
        "shard long, size long, terms array<long>",
    )
    num_entries, total_terms = entries_df.agg(F.count("*"), F.sum("size")).first()
    shard_freqs_df = (
        entries_df.select("shard", F.explode("terms").alias("term"))
        .groupBy("term", "shard")
        .count()
    )
    global_freqs_df = pin(
        shard_freqs_df.withColumn(
            "holders", F.sum("count").over(Window.partitionBy("term"))
        )
    )
    for shard in range(num_shards):
        doc_freq_table = (
            global_freqs_df.filter(F.col("shard") == shard)
            .select("term", "holders")
            .toArrow()
        )
        terms = doc_freq_table["term"].to_numpy().view(np.uint64)
        order = np.argsort(terms)
        yield CollectionStats(
            num_entries,
            total_terms or 0,
            terms[order],
            doc_freq_table["holders"].to_numpy()[order],
        )


def _tokenize_item_parts(qa_pairs: Iterable[Sequence[str]]) -> HashedWords:
    return HashedWords(
        pa.array([part for pair in qa_pairs for part in pair], pa.string())
    )


class _IndexEntries:
    """Index entries built from ``parts``, which alternates between each item's question and answer.

    Entry ``i`` belongs to ``items[i]`` and has the n-grams ``terms[offsets[i]:offsets[i + 1]]``. Every leak
    matches at least ``enough[i]`` n-grams for some entry ``i`` of its item.
    """

    def __init__(self, parts: HashedWords, rules: LeakRules) -> None:
        self.items = []
        self.enough = []
        self.run_sizes = set()
        entry_ngrams = []
        for item_idx in range(len(parts.counts) // 2):
            for part, min_covered in _select_parts_to_index(
                parts.of(2 * item_idx), parts.of(2 * item_idx + 1), rules
            ):
                ngram_size = min(rules.gram_words, len(part))
                entry_ngrams.append(hash_ngrams(part, ngram_size))
                self.items.append(item_idx)
                self.enough.append(max(ceil(min_covered / ngram_size), 1))
                self.run_sizes.add(ngram_size)
        self.terms = np.concatenate([np.empty(0, np.uint64), *entry_ngrams])
        self.offsets = counts_to_offsets(
            np.array([len(ngrams) for ngrams in entry_ngrams], np.int64)
        )


def _select_parts_to_index(
    question: np.ndarray, answer: np.ndarray, rules: LeakRules
) -> list[tuple[np.ndarray, int]]:
    """Return (part, minimum covered words) pairs for an item. Any leak meets the minimum for at least one part."""
    shorter, longer = sorted((answer, question), key=len)
    total_words = len(shorter) + len(longer)
    if total_words < rules.gram_words:
        return []
    min_covered_shorter, min_covered_longer = (
        int(rules.min_overlap * len(part)) for part in (shorter, longer)
    )
    if not len(shorter):
        return [(longer, min_covered_longer)]
    # A short answer like "yes" appears in most documents, so search on the words required from the longer part.
    remaining_words = min(rules.min_words, total_words) - len(shorter)
    if len(shorter) < rules.gram_words and remaining_words > 0:
        return [(longer, min(min_covered_longer, remaining_words))]
    return [(longer, min_covered_longer), (shorter, min_covered_shorter)]


class _ItemIndex:
    """Tokenized benchmark items and a BM25 index over their entries."""

    def __init__(
        self,
        items: list[tuple[int | None, str, str]],
        rules: LeakRules,
        collection: CollectionStats | None = None,
    ) -> None:
        self._rules = rules
        parts = _tokenize_item_parts(item[1:] for item in items)
        self._items = [
            (item[0], parts.of(2 * i), parts.of(2 * i + 1))
            for i, item in enumerate(items)
        ]

        entries = _IndexEntries(parts, rules)
        self._item_of = np.array(entries.items, np.int64)
        self._run_sizes = sorted(entries.run_sizes)
        min_matches = np.array(entries.enough, np.int64)
        self._index = Bm25Index(
            entries.terms,
            entries.offsets,
            1.0,
            enough=min_matches,
            collection=collection,
        )

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        doc_ids = batch["doc_id"].to_pylist()
        leak_rows = [
            (doc_ids[doc_idx], *leak)
            for doc_idx, *leak in self._verified(HashedWords(batch["text"]))
        ]
        return list(zip(*leak_rows)) or [()] * 5

    def _verified(self, words: HashedWords) -> Iterator[tuple]:
        rules = self._rules
        for (doc_idx, item_idx), score in self._retrieved(words).items():
            item_id, *parts = self._items[item_idx]
            total_words = sum(map(len, parts))
            covered_counts = [
                _count_covered_words(part, words.of(doc_idx), rules.gram_words)
                for part in parts
            ]
            overlaps = [
                count / len(part) if len(part) else None
                for count, part in zip(covered_counts, parts)
            ]
            if (
                sum(covered_counts) >= min(rules.min_words, total_words)
                and max(filter(None, overlaps)) >= rules.min_overlap
            ):
                yield doc_idx, item_id, score, *overlaps

    def _retrieved(self, words: HashedWords) -> dict[tuple[int, int], float]:
        """Return the best BM25 score for each candidate (document, item) pair."""
        best_scores = {}
        for ngram_size in self._run_sizes:
            ngrams, ngram_starts = words.grams(ngram_size)
            doc_offsets = np.searchsorted(ngram_starts, words.offsets)
            doc_indices, entries, scores = self._index.search(
                ngrams, doc_offsets[:-1], doc_offsets[1:]
            )
            for doc_idx, item_idx, score in zip(
                doc_indices.tolist(),
                self._item_of[entries].tolist(),
                scores.round(12).tolist(),
            ):
                best_scores[doc_idx, item_idx] = max(
                    score, best_scores.get((doc_idx, item_idx), 0)
                )
        return best_scores


def _count_covered_words(
    part: np.ndarray, doc_words: np.ndarray, max_ngram_size: int
) -> int:
    """Count the words of ``part`` covered by n-grams found in the document. A part shorter than n must match in full."""
    ngram_size = min(max_ngram_size, len(part))
    if not ngram_size:
        return 0
    is_match = np.isin(
        hash_ngrams(part, ngram_size), hash_ngrams(doc_words, ngram_size)
    )
    return np.count_nonzero(np.convolve(is_match, np.ones(ngram_size)))
