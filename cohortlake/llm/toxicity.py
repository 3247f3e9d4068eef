"""Toxicity scoring with a subsequence-kernel SVM, which detects insults obfuscated by gaps or insertions.

Sentences and documents are treated as bags of short spans and scored by their most toxic spans.
Training uses multiple-instance learning (Andrews et al., NIPS 2002): every span of a clean sentence is a negative
example, and a toxic sentence is represented by its witness, the span that best explains its label.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    desc,
    explode,
    expr,
    left,
    lit,
    struct,
    xxhash64,
)

from cohortlake.llm.runtime import (
    prepare,
    sample_texts,
    make_text_udf,
    iter_text_slices,
)
from cohortlake.llm.string_kernel import KernelClassifier, Nystroem, SubsequenceKernel
from cohortlake.llm.words import RaggedArray, WordCache, split_at_spaces
from cohortlake.session import materialize

# Texts scoring at or above this threshold are classified as toxic.
THRESHOLD = 0.7

# Maximum span length. Longer words are split into sliding windows of this size with 50% overlap.
_SPAN_CHARACTERS = 24

# Minimum number of consecutive single characters that are also joined into one spelt-out word.
_MIN_SPELT_OUT_LENGTH = 4

# Prefix lengths used for stemming: spans that share a prefix may be forms of the same word.
_STEM_LENGTHS = (4, 6, 8)

_SENTENCE_END = re.compile(r"(?<=\w\w[.!?])\s+|\n+")
_TRAINING_TASKS = 6

# Prior log-odds coefficients: an intercept and a weight for each of the top two margins. One clear insult is enough
# to make a text toxic, unless the labels indicate otherwise.
_CALIBRATION_PRIOR = (0.0, 4.0, 0.0)
_CALIBRATION_REGULARIZATION = 4.0


@dataclass(frozen=True)
class TrainingSettings:
    """Training data limits and SVM hyperparameters.

    At most ``texts_per_label`` texts are sampled per label. From these, the ``max_witnesses`` most frequent witnesses
    and the ``max_spans`` most frequent clean spans are collected. Each of the ``passes`` fits the SVM to the witnesses
    and up to ``hard_negatives`` additional clean spans, those with the highest loss so far.
    """

    texts_per_label: int = 5000
    max_witnesses: int = 1000
    max_spans: int = 100_000
    landmarks: int = 640
    hard_negatives: int = 1000
    passes: int = 3
    cost: float = 1.0
    kernel: SubsequenceKernel = SubsequenceKernel()


def sample_labelled_texts(
    documents_df: DataFrame,
    labels_df: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Sample training texts using ``labels_df`` (``doc_id``, ``toxic``). Only the sampled labels are broadcast."""
    valid_labels_df = labels_df.select(
        "doc_id", col("toxic").cast("int").alias("toxic")
    ).dropna()
    clean_df, toxic_df = (
        valid_labels_df.filter(valid_labels_df.toxic == label)
        .orderBy(xxhash64("doc_id"))
        .limit(settings.texts_per_label)
        for label in (0, 1)
    )
    return documents_df.select("doc_id", "text").join(
        broadcast(clean_df.union(toxic_df)), "doc_id"
    )


def train_toxicity(
    labelled_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train a model for ``score_toxicity`` on rows with a ``text`` and a ``toxic`` label of 1 or 0.

    The texts may be sentences or whole documents; see ``label_sentences``. Rows with a null label or text are
    ignored, and duplicates count once. With no toxic examples, the model classifies nothing as toxic.
    """
    spark = prepare(labelled_df.sparkSession)
    labelled_df = labelled_df.withColumn("toxic", col("toxic").cast("int")).filter(
        "toxic in (0, 1)"
    )
    sample_df = sample_texts(labelled_df, "toxic", settings.texts_per_label)
    sample_df = materialize(sample_df.repartition(_TRAINING_TASKS), "labelled-sample")
    classifier = _fit_classifier(label_sentences(sample_df, settings), settings)

    broadcast_model = spark.sparkContext.broadcast(ToxicityModel(classifier))
    top_margins_udf = make_text_udf(
        spark,
        lambda texts: pa.array(list(broadcast_model.value.worst_margins(texts))),
        "array<double>",
    )
    scored = sample_df.select(
        top_margins_udf("text").alias("margins"), "toxic"
    ).toArrow()
    margins = pc.list_flatten(scored["margins"]).to_numpy().reshape(-1, 2)
    return ToxicityModel(
        classifier, _fit_platt_scaling(margins, scored["toxic"].to_numpy())
    )


def label_sentences(
    labelled_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> DataFrame:
    """Derive sentence labels from text labels, returning ``toxic``, ``origin``, ``spans`` and, if toxic, ``witness``.

    Every sentence of a clean text is labelled clean. In a toxic text, the sentence with the highest-evidence span is
    labelled toxic, as is any other with a span significantly associated with toxic texts. The rest are dropped.
    """
    prepare(labelled_df.sparkSession)
    texts_df = labelled_df.select("toxic", "text", xxhash64("text").alias("origin"))
    sentences_df = materialize(
        texts_df.mapInArrow(
            _split_sentences, "toxic int, origin long, spans array<string>"
        ),
        "sentences",
    )

    candidates_df = broadcast(
        _compute_span_log_odds(sentences_df)
        .orderBy(desc("evidence"), "span")
        .limit(settings.max_spans)
    )
    toxic_sentences_df = (
        sentences_df.filter("toxic = 1")
        .select("origin", "spans", explode("spans").alias("span"))
        .join(candidates_df, "span")
        .groupBy("origin", "spans")
        .agg(
            F.max(struct("evidence", F.length("span").alias("size"), "span")).alias(
                "best"
            )
        )
        .withColumn(
            "first", col("best") == F.max("best").over(Window.partitionBy("origin"))
        )
        .filter("first or best.evidence > 0")
        .selectExpr("1 as toxic", "origin", "spans", "best.span as witness")
    )
    return toxic_sentences_df.unionByName(
        sentences_df.filter("toxic = 0"), allowMissingColumns=True
    )


def score_toxicity(
    documents_df: DataFrame, model: ToxicityModel, into: str = "toxicity"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 for each whole ``text``; higher means more likely to be toxic.

    Texts that are null, empty or contain no words get the minimum score. All rows are kept, including duplicates, and
    an existing column named ``into`` is replaced.
    """
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        documents_df.sparkSession,
        lambda texts: broadcast_model.value.score(texts),
        "double",
    )
    return documents_df.withColumn(into, score_udf("text"))


class ToxicityModel:
    """A span classifier with a logistic calibration that maps a text's top two margins to its score.

    Span margins are cached per worker.
    """

    def __init__(
        self, classifier: KernelClassifier, scale: Sequence[float] = _CALIBRATION_PRIOR
    ) -> None:
        self.machine = classifier
        self.scale = np.array(scale)
        self._cache = WordCache(pa.float64())

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score of each text."""
        return pa.array(
            _logistic(self.scale[0] + self.worst_margins(texts) @ self.scale[1:])
        )

    def worst_margins(self, texts: pa.Array) -> np.ndarray:
        """Return the two largest span margins of each text in descending order, floored at -1."""
        vocabulary, spans = split_spans(texts)
        margins = self._cache.results(vocabulary, self._margins).to_numpy()[
            spans.values
        ]
        candidates = np.flatnonzero(margins > -1)
        text_indices = np.searchsorted(spans.offsets, candidates, side="right") - 1
        sorted_margins = margins[candidates][
            np.lexsort([-margins[candidates], text_indices])
        ]
        ranks = np.arange(len(text_indices)) - np.searchsorted(
            text_indices, text_indices
        )
        top_margins = np.full((len(texts), 2), -1.0)
        top_margins[text_indices[ranks < 2], ranks[ranks < 2]] = sorted_margins[
            ranks < 2
        ]
        return top_margins

    def _margins(self, spans: pa.Array) -> pa.Array:
        return pa.array(
            self.machine.margins(spans.to_numpy(zero_copy_only=False)), pa.float64()
        )


def split_spans(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split texts into lowercase spans for the kernel, returning the vocabulary and each text's indices into it.

    Each whitespace-delimited token yields its words and, if there are several, their concatenation, so punctuation
    inside an insult cannot hide it. Consecutive single characters are likewise also joined into one word.
    """
    tokens, tokens_by_text = split_at_spaces(texts)
    separated = pc.ascii_trim_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(tokens), r"[^\pL\pM\pN]+", " ")
    )
    concatenated = pc.replace_substring(separated, " ", "")
    variants = pc.if_else(
        pc.equal(separated, concatenated),
        separated,
        pc.binary_join_element_wise(separated, concatenated, " "),
    )
    variants, tokens_by_text = _add_spelt_out_words(variants, tokens_by_text)
    words, words_by_token = split_at_spaces(variants)
    spans, spans_by_word = split_at_spaces(_split_long_words(words))
    return spans, tokens_by_text.expand(words_by_token.expand(spans_by_word))


def _add_spelt_out_words(
    vocabulary: pa.Array, texts: RaggedArray
) -> tuple[pa.Array, RaggedArray]:
    single_char_positions = np.flatnonzero(
        (pc.utf8_length(vocabulary).to_numpy() == 1)[texts.values]
    )
    text_numbers = np.searchsorted(texts.offsets, single_char_positions, side="right")
    run_offsets = np.flatnonzero(
        np.diff(single_char_positions + text_numbers, prepend=-2, append=-2) != 1
    )
    long_runs = np.flatnonzero(np.diff(run_offsets) >= _MIN_SPELT_OUT_LENGTH)
    run_chars = pa.ListArray.from_arrays(
        np.append(run_offsets, len(single_char_positions)),
        vocabulary.take(texts.values[single_char_positions]),
    )
    run_starts = single_char_positions[run_offsets[long_runs]]
    values = np.insert(
        texts.values, run_starts, len(vocabulary) + np.arange(len(long_runs))
    )
    joined_words = pc.binary_join(run_chars.take(long_runs), "")
    return pa.concat_arrays([vocabulary, joined_words]), RaggedArray(
        values, texts.offsets + np.searchsorted(run_starts, texts.offsets)
    )


def _split_long_words(words: pa.Array) -> pa.Array:
    is_long = pc.greater(pc.utf8_length(words), _SPAN_CHARACTERS)
    stride = _SPAN_CHARACTERS // 2
    windows = [
        " ".join(
            word[start : start + _SPAN_CHARACTERS]
            for start in range(0, len(word) - stride, stride)
        )
        for word in words.filter(is_long).to_pylist()
    ]
    return pc.replace_with_mask(words, is_long, pa.array(windows, pa.string()))


def _split_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for texts in iter_text_slices(batch["text"]):
            sentences = pa.array(
                map(_SENTENCE_END.split, texts.to_pylist()), pa.list_(pa.string())
            )
            vocabulary, spans = split_spans(sentences.values)
            rows = (
                batch.select(["toxic", "origin"])
                .slice(offset)
                .take(sentences.value_parent_indices())
            )
            span_lists = pa.ListArray.from_arrays(
                spans.offsets.astype(np.int32), vocabulary.take(spans.values)
            )
            yield rows.append_column("spans", span_lists)
            offset += len(texts)


def _compute_span_log_odds(sentences_df: DataFrame) -> DataFrame:
    """Return the spans associated with toxic texts, with log odds against chance; values above 0 are significant.

    Individual forms of an insult may be too rare to be significant, so each span takes the maximum log odds of its
    stems, the longest being the full span plus a trailing space. A stem is counted once per distinct preceding span,
    so near-duplicates of one toxic text do not inflate the counts of its words.
    """
    terminated_span = concat("span", lit(" "))
    stems = explode(
        array(
            terminated_span,
            *(left(terminated_span, lit(length)) for length in _STEM_LENGTHS),
        )
    ).alias("stem")
    contexts_df = sentences_df.selectExpr(
        "toxic", "inline(arrays_zip(spans, array_prepend(spans, ''))) as (span, before)"
    )
    contexts_df = (
        contexts_df.filter("span is not null")
        .distinct()
        .select("toxic", "before", stems)
        .distinct()
    )
    counts_df = contexts_df.groupBy("stem").agg(
        expr("count_if(toxic = 1) hits"), expr("count_if(toxic = 0) misses")
    )
    counts_df = materialize(counts_df, "stem-counts")
    num_stems, num_toxic, num_clean = counts_df.selectExpr(
        "count(*) + 1", "nvl(sum(hits), 0) + 1", "nvl(sum(misses), 0) + 1"
    ).first()
    # Log-likelihood ratio of "the stem is an insult" versus chance, assuming 1% of an insult's uses are in clean texts.
    toxic_weight = math.log(0.99 * (num_toxic + num_clean) / num_toxic)
    clean_weight = min(math.log(0.01 * (num_toxic + num_clean) / num_clean), -1)
    log_ratio = col("hits") * max(toxic_weight, 0.01) + col("misses") * clean_weight
    log_odds_df = counts_df.filter(log_ratio > 0).select(
        "stem", (log_ratio - math.log(num_stems)).alias("evidence")
    )
    candidates_df = log_odds_df.filter("endswith(stem, ' ')").selectExpr(
        "rtrim(stem) as span"
    )
    return (
        candidates_df.select("span", stems)
        .join(log_odds_df, "stem")
        .groupBy("span")
        .agg(F.max("evidence").alias("evidence"))
    )


def _fit_classifier(
    sentences_df: DataFrame, settings: TrainingSettings
) -> KernelClassifier:
    witnesses_df = (
        sentences_df.filter("toxic = 1").select("origin", "witness").distinct()
    )
    witnesses, witness_counts = _get_most_frequent_spans(
        witnesses_df.select("witness"), settings.max_witnesses
    )
    if not len(witnesses):
        return KernelClassifier()
    clean_spans, clean_counts = _get_most_frequent_spans(
        sentences_df.filter("toxic = 0").select(explode("spans")), settings.max_spans
    )

    classifier = KernelClassifier(bias=0.0)
    negative_indices = np.zeros(0, np.int64)
    for _ in range(settings.passes):
        margins = classifier.margins(clean_spans)
        hardest_indices = np.lexsort(
            [-margins, -clean_counts * np.maximum(margins + 1, 0) ** 2]
        )
        negative_indices = np.union1d(
            negative_indices, hardest_indices[: settings.hard_negatives]
        )
        positives = witnesses[: settings.landmarks // 2]
        feature_map = Nystroem(
            settings.kernel,
            [
                *positives,
                *clean_spans[hardest_indices[: settings.landmarks - len(positives)]],
            ],
        )
        labels = np.repeat([1.0, -1.0], [len(witnesses), len(negative_indices)])
        costs = settings.cost * np.concatenate(
            [witness_counts, clean_counts[negative_indices]]
        )
        classifier = feature_map.train(
            [*witnesses, *clean_spans[negative_indices]], labels, costs
        )
    return classifier


def _fit_platt_scaling(
    margins: np.ndarray, labels: np.ndarray, num_iterations: int = 200
) -> np.ndarray:
    """Fit Platt scaling: a logistic regression solved by damped Newton steps and regularized toward the prior."""
    features = np.column_stack([np.ones(len(labels)), margins])
    weights = np.array(_CALIBRATION_PRIOR)
    for _ in range(num_iterations):
        probs = _logistic(features @ weights)
        gradient = features.T @ (probs - labels) + _CALIBRATION_REGULARIZATION * (
            weights - _CALIBRATION_PRIOR
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _CALIBRATION_REGULARIZATION * np.eye(len(weights))
        weights -= np.linalg.solve(hessian, gradient) / 4
    # Keep the margin weights non-negative so that a more toxic span never lowers the score.
    return np.maximum(weights, [-np.inf, 0, 0])


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _get_most_frequent_spans(
    spans_df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    counts_df = (
        spans_df.toDF("span")
        .groupBy("span")
        .count()
        .orderBy(desc("count"), xxhash64("span"))
        .limit(limit)
    )
    return tuple(column.to_numpy() for column in counts_df.toArrow().columns)
