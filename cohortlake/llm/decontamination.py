"""Benchmark decontamination: find candidates by latent retrieval and exact lookups, then verify their word overlap."""

from __future__ import annotations

import functools
import heapq
import itertools
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    concat,
    flatten,
    length,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    unhex,
    xxhash64,
)

from cohortlake.llm.clues import NgramFilter
from cohortlake.llm.latent import (
    SPARSE_ROWS_SCHEMA,
    TERM_BITS,
    NUM_TERMS,
    Passages,
    SparseRows,
    TfidfVectorizer,
    split_passages,
    randomized_svd,
)
from cohortlake.llm.runtime import (
    make_text_udf,
    iter_text_slices,
    get_unused_column_name,
)
from cohortlake.llm.words import RaggedArray, lengths_to_offsets, hash_text_words
from cohortlake.operators.joins import lookup_join
from cohortlake.operators.shaping import union_all
from cohortlake.session import materialize

_LEAKS_SCHEMA = "array<struct<item_id: long, cosine: double, lcs_share: double, verbatim: boolean, answer_found: boolean>>"
_LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "lcs_share": pa.float64(),
        "verbatim": pa.bool_(),
        "answer_found": pa.bool_(),
    }
)

_ANSWER_MARKER = re.compile(
    r"(?:\b(?:answer|solution)|(?:^|\n)\s*a)\s*:|\n####", re.IGNORECASE
)

# An item with no explicit answer is treated as a completion task, with this many trailing words as its answer.
_CLOSING_WORDS = 5

# Number of cosine similarities computed per batch.
_SEARCH_CELLS = 1 << 18


@dataclass(frozen=True)
class DecontaminationSettings:
    """Settings for candidate retrieval and leak verification.

    Retrieval: passages of ``passage_words`` words are compared in ``rank`` latent dimensions, and every pair that
    reaches ``min_cosine`` is verified. The latent space is fitted on the benchmark and a sample of about
    ``sample_documents`` documents. The benchmark is indexed in blocks of about ``index_characters`` to bound the data
    collected and broadcast; each block requires one pass over the documents. A partial leak can have any cosine
    similarity, so exact lookups derived from the rules below also return every position that could satisfy a rule.

    Verification: a window of 1.5 times an item's length is a leak if it contains the fraction ``min_lcs_share`` of the
    item's words in order; or the lower fraction ``answered_lcs_share``, with the answer nearby; or ``verbatim_words``
    consecutive words of the item. Nearby means within two passages plus half the item's length of that window.
    """

    passage_words: int = 32
    rank: int = 128
    min_cosine: float = 0.35
    sample_documents: int = 1000
    index_characters: int = 4 << 20
    min_lcs_share: float = 0.65
    answered_lcs_share: float = 0.45
    verbatim_words: int = 13


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Add ``leaks``, the benchmark items found anywhere in each document's text, and a ``contaminated`` flag.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. A missing answer falls back to the text after
    "Answer:", then to the item's trailing words. Each leak has ``item_id``, ``cosine``, ``lcs_share``, ``verbatim``
    and ``answer_found``. Case and punctuation are ignored. Additional benchmark blocks never copy the documents to
    disk: only the leaks are materialized, then joined back once. A single block needs no join.

    Documents and items whose text is null, empty or has no words produce no leaks, nor does an empty benchmark. All
    document rows are kept, including duplicates; items are deduplicated. Existing ``leaks`` and ``contaminated``
    columns are overwritten.
    """
    spark = documents.sparkSession
    answer_expr = "answer" if "answer" in benchmark.columns else "null"
    items = benchmark.filter("text != ''").selectExpr(
        "cast(item_id as long)", "text", f"cast({answer_expr} as string)"
    )
    items = items.toDF("item_id", "text", "answer").distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 0) / settings.index_characters
    )

    vectorizer = TfidfVectorizer.fit(documents, settings.passage_words)
    sample_modulus = max(documents.count() // max(settings.sample_documents, 1), 1)
    sampled_texts = (
        documents.filter(pmod(xxhash64("doc_id", "text"), lit(sample_modulus)) == 0)
        .select("text")
        .distinct()
    )
    sample = materialize(
        sampled_texts.orderBy(xxhash64("text")).limit(settings.sample_documents),
        "index-sample",
    )

    def search_block(block: int) -> Column:
        block_items = items.filter(pmod(xxhash64("text"), lit(num_blocks)) == block)
        index = spark.sparkContext.broadcast(
            BenchmarkIndex(block_items, sample, vectorizer, settings)
        )
        return make_text_udf(
            spark, functools.partial(_search_index, index), _LEAKS_SCHEMA
        )("text")

    annotated_docs = documents.withColumn(
        "leaks", search_block(0) if num_blocks else array().cast(_LEAKS_SCHEMA)
    )
    if num_blocks > 1:
        annotated_docs = _merge_leaks(
            annotated_docs,
            [
                _materialize_leaks(documents, search_block(block))
                for block in range(1, num_blocks)
            ],
        )
    return annotated_docs.withColumns(
        {"leaks": sort_array("leaks"), "contaminated": size("leaks") > 0}
    )


def common_subsequence_length(item: list[int], words: list[int]) -> int:
    """Return the longest common subsequence (LCS) length by the bit-vector method of Crochemore et al. (IPL 2001)."""
    position_masks: dict[int, int] = defaultdict(int)
    for position, word in enumerate(item):
        position_masks[word] |= 1 << position
    unmatched = full_mask = (1 << len(item)) - 1
    for match_mask in filter(None, map(position_masks.get, words)):
        unmatched = (
            (unmatched + (unmatched & match_mask)) | (unmatched & ~match_mask)
        ) & full_mask
    return len(item) - unmatched.bit_count()


class BenchmarkIndex:
    """Search index over one block of benchmark items, holding their words, answers and passage embeddings."""

    def __init__(
        self,
        items: DataFrame,
        sample: DataFrame,
        vectorizer: TfidfVectorizer,
        settings: DecontaminationSettings,
    ) -> None:
        self._weighting = vectorizer
        self._settings = settings
        item_data = (
            items.toArrow()
            .sort_by([(name, "ascending") for name in items.columns])
            .to_pydict()
        )
        self._item_ids = item_data["item_id"]
        self._items = hash_text_words(pa.array(item_data["text"], pa.string()))
        self._answers = hash_text_words(
            pa.array(
                map(_extract_answer, item_data["text"], item_data["answer"]),
                pa.string(),
            )
        )

        passages = split_passages(self._items, settings.passage_words)
        self._passage_items = passages.text
        self._passage_starts = passages.start
        # Lower the threshold for short items, which cover only part of a document passage.
        self._thresholds = settings.min_cosine * np.sqrt(
            passages.length / settings.passage_words, dtype=np.float32
        )
        # Restrict the matrix columns to the items' terms, since no other term can increase similarity to an item.
        terms = np.unique(passages.counts.columns.values)
        self._columns = np.full(NUM_TERMS, -1, np.int32)
        self._columns[terms] = np.arange(len(terms))
        self._basis = self._fit(items, sample, len(terms))
        embeddings = self._project(passages)
        self._norms = np.maximum(np.linalg.norm(embeddings, axis=1), 1e-6)
        self._directions = np.ascontiguousarray(
            embeddings.T / (self._norms * self._thresholds)
        )
        self._clues = self._clues_to_rules()

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the leaks of indexed items found in each text."""
        words = hash_text_words(texts)
        passages = split_passages(words, self._settings.passage_words)
        embeddings = self._project(passages)
        candidates = defaultdict(set)
        for doc_passage, item_passage in self._candidates(embeddings):
            candidates[
                passages.text[doc_passage], self._passage_items[item_passage]
            ].add(passages.start[doc_passage])
        for ngram_filter in self._clues:
            for text_index, item_index, position in ngram_filter.search(words):
                candidates[text_index, item_index].add(position)
        leaks: list[list[dict]] = [[] for _ in range(len(texts))]
        for (text_index, item_index), positions in candidates.items():
            if metrics := self._check(words.row(text_index), item_index, positions):
                cosine = self._cosine(
                    embeddings[
                        slice(
                            *np.searchsorted(
                                passages.text, [text_index, text_index + 1]
                            )
                        )
                    ],
                    item_index,
                )
                leaks[text_index].append(
                    {"item_id": self._item_ids[item_index], "cosine": cosine, **metrics}
                )
        return pa.array(leaks, pa.list_(_LEAK_ARROW_TYPE))

    def _clues_to_rules(self) -> list[NgramFilter]:
        """Build the verbatim n-gram, answer and rare-word filters. Every leak matches at least one of them."""
        settings = self._settings
        items = self._items
        explicit_answers = self._answers
        answers = [
            self._answer(item_index) for item_index in range(len(self._item_ids))
        ]
        answers = RaggedArray(
            np.concatenate([explicit_answers.values[:0], *answers]),
            lengths_to_offsets(np.fromiter(map(len, answers), int)),
        )
        # Short answers are too common to look up, so search for those items' words at the lower LCS threshold.
        lower_share = min(settings.answered_lcs_share, settings.min_lcs_share)
        min_words = _min_words_for_share(
            np.where(
                answers.lengths < _CLOSING_WORDS, lower_share, settings.min_lcs_share
            ),
            items.lengths,
        )
        idf = self._weighting.inverse_frequencies[items.values >> 64 - TERM_BITS]
        return [
            NgramFilter.of_runs(items, settings.verbatim_words),
            NgramFilter.of_runs(answers, _CLOSING_WORDS),
            NgramFilter.of_subsequences(
                items, idf, min_words, _get_window_length(items.lengths)
            ),
        ]

    def _answer(self, item_index: int) -> np.ndarray:
        item = self._items.row(item_index)
        explicit_answer = self._answers.row(item_index)
        return (
            explicit_answer
            if len(explicit_answer) and len(item)
            else item[-_CLOSING_WORDS:]
        )

    def _candidates(self, embeddings: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield every (document passage, item passage) pair whose latent cosine similarity reaches the threshold.

        The direction of a passage that lies mostly outside the latent space could be dominated by a single shared
        word, so its norm is clamped to at least that of the item passage.
        """
        norms = np.sqrt(np.einsum("ij,ij->i", embeddings, embeddings))
        batch_size = _SEARCH_CELLS // max(len(self._norms), 1) + 1
        min_norm = self._norms.min(initial=1)
        for start in range(0, len(embeddings), batch_size):
            scores = embeddings[start : start + batch_size] @ self._directions
            rows = np.flatnonzero(
                scores.max(axis=1, initial=0)
                >= np.maximum(norms[start : start + batch_size], min_norm)
            )
            ratios = scores[rows] / np.maximum(norms[start + rows, None], self._norms)
            matched_rows, item_passages = np.nonzero(ratios >= 1)
            yield from zip(
                (start + rows[matched_rows]).tolist(), item_passages.tolist()
            )

    def _cosine(self, embeddings: np.ndarray, item_index: int) -> float:
        """Return the maximum norm-clamped cosine similarity to an item's passages, regardless of the threshold."""
        item_slice = slice(
            *np.searchsorted(self._passage_items, [item_index, item_index + 1])
        )
        norms = np.maximum(
            np.linalg.norm(embeddings, axis=1)[:, None], self._norms[item_slice]
        )
        return min(
            float(
                (
                    embeddings
                    @ self._directions[:, item_slice]
                    / norms
                    * self._thresholds[item_slice]
                ).max()
            ),
            1.0,
        )

    def _project(self, passages: Passages) -> np.ndarray:
        return (
            self._weighting.vectors(passages)
            .renumbered(self._columns)
            .times(self._basis)
        )

    def _fit(self, items: DataFrame, sample: DataFrame, num_terms: int) -> np.ndarray:
        """Fit the latent basis on item and sample passages, capping the sample's total weight at that of the items."""
        char_counts = [
            texts.agg(F.sum(length("text"))).first()[0] or 1
            for texts in (items, sample)
        ]
        shared = items.sparkSession.sparkContext.broadcast(
            (self._weighting, self._columns)
        )
        matrices = [
            texts.select("text").mapInArrow(
                functools.partial(_build_matrix_rows, shared, scale), SPARSE_ROWS_SCHEMA
            )
            for texts, scale in (
                (items, 1.0),
                (sample, math.sqrt(min(char_counts[0] / char_counts[1], 1))),
            )
        ]
        return randomized_svd(
            materialize(matrices[0].union(matrices[1]), "passages"),
            num_terms,
            self._settings.rank,
        )[1]

    def _check(
        self, text: np.ndarray, item_index: int, positions: set[int]
    ) -> dict | None:
        """Return match metrics for the best window around ``positions`` that qualifies as a leak, or ``None``."""
        settings = self._settings
        item = self._items.row(item_index)
        answer = self._answer(item_index)
        ngram_size = settings.verbatim_words
        max_window_size = _get_window_length(len(item))
        matches = []
        margin = (
            len(item) // 2
            + 2 * settings.passage_words
            + len(self._answers.row(item_index))
        )
        min_lcs, min_lcs_with_answer = _min_words_for_share(
            np.array([settings.min_lcs_share, settings.answered_lcs_share]), len(item)
        )
        for context in _iter_context_windows(
            text, positions, max_window_size + 2 * margin
        ):
            prefix_counts = np.cumulative_sum(
                np.isin(context, item), include_initial=True
            )
            window_size = min(max_window_size, len(context))
            overlap_counts = prefix_counts[window_size:] - prefix_counts[:-window_size]
            if overlap_counts.max() < min(min_lcs, min_lcs_with_answer, ngram_size):
                continue
            ngram_starts = np.flatnonzero(
                prefix_counts[ngram_size:] - prefix_counts[:-ngram_size] == ngram_size
            )
            verbatim_starts = [
                start
                for start in ngram_starts
                if context[start : start + ngram_size].tobytes() in item.tobytes()
            ]
            starts = np.arange(len(overlap_counts))
            has_verbatim = _any_between(
                verbatim_starts,
                starts - margin,
                starts + window_size + margin - ngram_size,
            )
            has_answer = _any_between(
                _find_phrase(answer, context),
                starts - margin,
                starts + window_size + margin - len(answer),
            )
            for verbatim, answer_found in itertools.product((True, False), repeat=2):
                min_length = (
                    1
                    if verbatim
                    else min(min_lcs, min_lcs_with_answer) if answer_found else min_lcs
                )
                candidate_starts = starts[
                    (has_verbatim == verbatim)
                    & (has_answer == answer_found)
                    & (overlap_counts >= min_length)
                ]
                if lcs_length := _longest_subsequence(
                    item, context, candidate_starts, window_size, min_length
                ):
                    matches.append((lcs_length / len(item), verbatim, answer_found))
        return (
            dict(zip(("lcs_share", "verbatim", "answer_found"), max(matches)))
            if matches
            else None
        )


def _get_window_length(num_words: int | np.ndarray) -> int | np.ndarray:
    """Return the LCS window length, kept close to the item's length so common words do not match by chance."""
    return num_words * 3 // 2


def _min_words_for_share(share: np.ndarray, num_words: int | np.ndarray) -> np.ndarray:
    """Return the minimum word count that reaches ``share`` of ``num_words``, allowing for floating-point error."""
    return np.maximum(np.ceil(share * num_words - 1e-9), 1).astype(np.int64)


def _iter_context_windows(
    text: np.ndarray, positions: set[int], radius: int
) -> Iterator[np.ndarray]:
    """Yield non-overlapping slices covering the words within ``radius`` of any of the positions."""
    first = last = min(positions)
    for position in sorted(positions):
        if position - last > 2 * radius:
            yield text[max(first - radius, 0) : last + radius]
            first = position
        last = position
    yield text[max(first - radius, 0) : last + radius]


def _find_phrase(phrase: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the start position of every occurrence of the phrase."""
    starts = np.arange(len(words) - len(phrase) + 1)
    for offset, word in enumerate(phrase):
        starts = starts[words[starts + offset] == word]
    return starts


def _any_between(
    positions: list[int] | np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
) -> np.ndarray:
    return np.searchsorted(positions, lower_bounds) < np.searchsorted(
        positions, upper_bounds, "right"
    )


def _longest_subsequence(
    item: np.ndarray,
    words: np.ndarray,
    starts: np.ndarray,
    window_size: int,
    min_length: int,
) -> int:
    """Return the maximum LCS length between the item and the windows at ``starts``, or 0 if below ``min_length``.

    Uses branch and bound: the LCS over a range of windows is an upper bound for each, so only the best range is split.
    """
    heap: list[tuple[int, int, int]] = []

    def push_range(first: int, count: int) -> None:
        range_words = words[starts[first] : starts[first + count - 1] + window_size]
        if (
            lcs_length := common_subsequence_length(item.tolist(), range_words.tolist())
        ) >= min_length:
            heapq.heappush(heap, (-lcs_length, count, first))

    if len(starts):
        push_range(0, len(starts))
    while heap:
        negated_length, count, first = heapq.heappop(heap)
        if count == 1:
            return -negated_length
        push_range(first, count // 2)
        push_range(first + count // 2, count - count // 2)
    return 0


def _materialize_leaks(documents: DataFrame, leaks: Column) -> DataFrame:
    """Materialize one block's non-empty ``leaks``, keyed by text ``digest``, so no task has to load two indexes."""
    contaminated_docs = documents.select("text", leaks.alias("leaks")).filter(
        "size(leaks) > 0"
    )
    return materialize(
        contaminated_docs.groupBy(_text_digest().alias("digest")).agg(
            F.max("leaks").alias("leaks")
        ),
        "leaks",
    )


def _merge_leaks(documents: DataFrame, block_leaks: list[DataFrame]) -> DataFrame:
    join_key = get_unused_column_name(documents, "digest")
    extra_leaks_col = get_unused_column_name(documents, "more_leaks")
    merged = (
        union_all(block_leaks)
        .groupBy("digest")
        .agg(flatten(collect_list("leaks")))
        .toDF(join_key, extra_leaks_col)
    )
    joined = lookup_join(
        documents.withColumn(join_key, _text_digest()),
        materialize(merged, "leaks"),
        join_key,
    )
    return joined.withColumn(
        "leaks", coalesce(concat("leaks", extra_leaks_col), "leaks")
    ).drop(join_key, extra_leaks_col)


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _extract_answer(text: str, answer: str | None) -> str:
    *question_parts, last_part = _ANSWER_MARKER.split(text)
    return answer or (last_part if question_parts else "")


def _build_matrix_rows(
    shared: Broadcast, scale: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vectorizer, columns = shared.value
    for batch in batches:
        for texts in iter_text_slices(batch.column(0)):
            rows = vectorizer.vectors(
                split_passages(hash_text_words(texts), vectorizer.passage_words)
            ).renumbered(columns)
            yield SparseRows(rows.columns, rows.weights * np.float32(scale)).to_arrow()


def _search_index(index: Broadcast, texts: pa.Array) -> pa.Array:
    return index.value.leaks(texts)
