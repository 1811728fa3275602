"""A linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). N-grams are extracted from lowercased,
space-padded words, so they also match stems and spellings not seen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revtide.llm import ragged
from revtide.llm.batches import (
    MAX_SLICE_BYTES,
    Columns,
    slice_by_size,
    sanitize_text,
    with_computed_columns,
)
from revtide.llm.optimizer import Adam, sigmoid
from revtide.llm.shipping import ship_library
from revtide.llm.words import HASH_MULTIPLIER, Words
from revtide.storage.scratch import materialize, workspace

SHORTEST_GRAM, LONGEST_GRAM = 3, 7
HASH_BITS = 22
# Pseudocount for each n-gram's document frequency, allocated in proportion to the class priors.
SMOOTHING = 4.0
# G-test critical value at p = 0.001; n-grams below it are not selected as features.
MIN_EVIDENCE = 10.8
# Added to the text length to bound the influence of a single n-gram in a very short text.
LENGTH_PADDING = 500
TRAINING_ROWS_PER_TASK = 3_500
TRAINING_STEPS = 250
LEARNING_RATE = 0.03
WEIGHT_DECAY = 1.0

_SPACE = ord(" ")


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with an n-gram hash, log-count ratio and fitted weight for each feature."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse (text, feature, value) arrays, where value = ratio * sqrt(n-gram density)."""
        words = Words.split(texts)
        feature_lookup = np.zeros(1 << HASH_BITS, np.min_scalar_type(len(self.grams)))
        feature_lookup[self.grams] = np.arange(1, len(self.grams) + 1)
        count_blocks = []
        for word_indices, ngrams in _hash_ngrams(words.vocabulary):
            feature_ids = feature_lookup[ngrams]
            matched = np.flatnonzero(feature_ids)
            count_blocks.append(
                _count_by_text(words, word_indices[matched], feature_ids[matched] - 1)
            )
        doc_indices, features, counts = np.concatenate(count_blocks, axis=1)
        length_scale = 1000 / (pc.utf8_length(texts).to_numpy() + float(LENGTH_PADDING))
        return (
            doc_indices,
            features,
            self.ratios[features] * np.sqrt(counts * length_scale[doc_indices]),
        )

    def score(self, texts: pa.Array) -> Columns:
        doc_indices, features, values = self.features(texts)
        logits = (
            np.bincount(doc_indices, values * self.weights[features], len(texts))
            + self.bias
        )
        return {"score": sigmoid(logits)}


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_features: int = 2_048,
) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Training reads the full text of at most ``max_training_rows`` labelled documents, sampled by a
    hash of their id. Spark counts their n-grams; only the values of the ``max_features`` most
    informative ones are collected to the driver to fit the weights. Null ids and labels are
    ignored, rows are deduplicated, and conflicting labels resolve to toxic. If no n-gram is
    selected, every text scores the smoothed fraction of toxic labels: 0.25 if there are no labels.
    """
    ship_library(docs.sparkSession)
    with workspace(docs.sparkSession) as scratch_dir:
        sample = materialize(
            _sample_training_data(docs, labels, max_training_rows), scratch_dir
        )
        counts = sample.mapInArrow(
            _count_document_frequencies, "gram int, toxic long, clean long"
        )
        totals = counts.groupBy("gram").agg(
            *(F.sum(c).alias(c) for c in ("toxic", "clean"))
        )
        selected = _select_informative_ngrams(
            materialize(totals, scratch_dir), max_features
        ).toArrow()
        ngrams = selected["gram"].to_numpy()
        ratios = selected["ratio"].to_numpy()
        model = ToxicityModel(ngrams, ratios, np.zeros(len(ngrams)), 0.0)
        schema = "features array<int>, values array<float>"
        features_df = with_computed_columns(
            sample, F.col("text"), schema, partial(_extract_sparse_features, model)
        )
        return _fit_logistic_regression(
            model, features_df.drop("text").toArrow().sort_by("doc_id")
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``: 1 if score >= 0.5.

    Only the text column is used. Null or empty text scores the same as text matching no features.
    """
    scored = with_computed_columns(
        docs,
        sanitize_text(text_column),
        "score double",
        model.score,
        3 * MAX_SLICE_BYTES,
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .repartition(-(-max_rows // TRAINING_ROWS_PER_TASK))
    )


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, n-gram hashes) for each n-gram length, ordered by word index."""
    joined = f" {' '.join(vocabulary.to_numpy(zero_copy_only=False))} "
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    alphabet = np.flatnonzero(np.bincount(code_points))
    normalization_table = np.zeros(alphabet[-1] + 1, np.uint64)
    normalization_table[alphabet] = [
        ord(c.lower()[0]) if c.isalnum() else _SPACE for c in map(chr, alphabet)
    ]
    code_points = hashes = normalization_table[code_points]
    word_indices = ragged.parent_indices(
        ragged.lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 1)
    )
    starts = np.arange(len(code_points) - 1)
    hashes = (hashes[:-1] * HASH_MULTIPLIER + code_points[1:]) * HASH_MULTIPLIER
    for length in range(3, LONGEST_GRAM + 1):
        can_extend = code_points[starts + (length - 2)] != _SPACE
        starts = starts[can_extend]
        hashes = (
            hashes[can_extend] + code_points[starts + (length - 1)]
        ) * HASH_MULTIPLIER
        if length >= SHORTEST_GRAM:
            yield word_indices[starts], (hashes >> np.uint64(64 - HASH_BITS)).view(
                np.int64
            )


def _count_by_text(
    words: Words, word_indices: np.ndarray, terms: np.ndarray
) -> np.ndarray:
    """Aggregate each vocabulary word's terms into stacked (text index, term, count) arrays."""
    terms_per_word = np.bincount(word_indices, minlength=len(words.vocabulary))
    word_positions = np.flatnonzero((terms_per_word > 0)[words.codes])
    codes = words.codes[word_positions]
    doc_indices = ragged.parent_indices(np.searchsorted(word_positions, words.offsets))
    doc_terms = terms[
        ragged.concat_ranges(
            ragged.lengths_to_offsets(terms_per_word)[codes], terms_per_word[codes]
        )
    ]
    keys = np.sort((np.repeat(doc_indices, terms_per_word[codes]) << 32) + doc_terms)
    offsets = ragged.run_offsets(keys)
    unique_keys = keys[offsets[:-1]]
    return np.stack([unique_keys >> 32, unique_keys & 0xFFFFFFFF, np.diff(offsets)])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean documents that contain each n-gram within one partition."""
    counts = np.zeros(2 << HASH_BITS, np.int32)
    for batch in batches:
        toxic = batch["toxic"].cast(pa.int64()).to_numpy()
        for start, stop in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), MAX_SLICE_BYTES
        ):
            words = Words.split(batch["text"][start:stop])
            for word_indices, ngrams in _hash_ngrams(words.vocabulary):
                doc_indices, doc_ngrams, _ = _count_by_text(words, word_indices, ngrams)
                np.add.at(
                    counts, 2 * doc_ngrams + toxic[start + doc_indices], np.int32(1)
                )
    ngrams = ragged.distinct(np.flatnonzero(counts) // 2)
    clean, toxic = counts.reshape(-1, 2)[ngrams].T.astype(np.int64)
    yield pa.record_batch(
        {"gram": ngrams.astype(np.int32), "toxic": toxic, "clean": clean}
    )


def _select_informative_ngrams(counts: DataFrame, max_features: int) -> DataFrame:
    """Return the top significant n-grams by G statistic, with their log-count ratios."""
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    toxic_prior = ((total_toxic or 0) + 1) / (
        (total_toxic or 0) + (total_clean or 0) + 2
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def compute_g_term(observed: Column, prior: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (toxic + clean) / prior)
        ).otherwise(0)

    g_statistic = 2 * (
        compute_g_term(toxic, toxic_prior) + compute_g_term(clean, 1 - toxic_prior)
    )
    ratio = F.log(
        (toxic / toxic_prior + SMOOTHING) / (clean / (1 - toxic_prior) + SMOOTHING)
    )
    selected = (
        counts.filter(g_statistic >= MIN_EVIDENCE)
        .orderBy(g_statistic.desc(), "gram")
        .limit(max_features)
    )
    return selected.select("gram", ratio.alias("ratio"))


def _extract_sparse_features(model: ToxicityModel, texts: pa.Array) -> Columns:
    doc_indices, features, values = model.features(texts)
    order = np.argsort(doc_indices, kind="stable")
    offsets = ragged.lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
    return {
        "features": ragged.to_lists(features[order].astype(np.int32), offsets),
        "values": ragged.to_lists(values[order].astype(np.float32), offsets),
    }


def _fit_logistic_regression(
    model: ToxicityModel, training_data: pa.Table
) -> ToxicityModel:
    """Fit the weights and bias by L2-regularized logistic regression."""
    labels = training_data["toxic"].to_numpy().astype(float)
    features, offsets = ragged.from_lists(training_data["features"])
    features = features.astype(np.intp)
    doc_indices = ragged.parent_indices(offsets)
    values = ragged.from_lists(training_data["values"])[0].astype(float)
    weights = np.zeros(len(model.grams))
    bias = np.log([(labels.sum() + 0.5) / (len(labels) - labels.sum() + 1.5)])
    # The bias starts further from its optimum than any weight, so it uses a higher learning rate.
    weight_optimizer = Adam([weights])
    bias_optimizer = Adam([bias])
    for _ in range(TRAINING_STEPS if len(weights) else 0):
        errors = (
            sigmoid(
                np.bincount(doc_indices, values * weights[features], len(labels)) + bias
            )
            - labels
        )
        gradient = np.bincount(features, values * errors[doc_indices], len(weights))
        weight_optimizer.step([gradient + WEIGHT_DECAY * weights], LEARNING_RATE)
        bias_optimizer.step([errors.sum()], 5 * LEARNING_RATE)
    return replace(model, weights=weights, bias=float(bias[0]))
