"""Toxicity scoring with a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Implements the model from Wang and Manning, "Baselines and Bigrams" (2012), with logistic regression as the classifier.
Character n-grams let the model generalize from a word to its inflections and misspellings.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fitloom.functions.draws import DEFAULT_SEED, random_uniform
from fitloom.llm.documents import (
    map_slices,
    configure_arrow_batch_size,
    iter_text_slices,
    sanitized_text,
)
from fitloom.llm.ragged import Ragged
from fitloom.llm.words import character_ngrams, character_class_mask, lower_case_words
from fitloom.operators.joins import hint_build_side
from fitloom.session import materialize, materialize_with_count

MAX_TRAINING_ROWS = 200_000

# Longer n-grams distinguish a compound word from harmless words that share its substrings.
_NGRAM_ORDERS = (3, 5, 7, 9)
_HASH_BITS = 22
_COUNT_BLOCKS = 64
_MIN_LOG_RATIO = 0.25
_MAX_FEATURES = 2**14


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model in which a text's log-odds are the bias plus the weights of its distinct hashed n-grams."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    min_evidence: float = 15.0,
    penalty: float = 3.0,
    seed: int = DEFAULT_SEED,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    If more than ``max_training_rows`` are labelled, a random sample of about that size is used. The features are
    the n-grams whose counts differ most significantly between the classes: at most 16,384, each with a G statistic of
    at least ``min_evidence``. ``penalty`` is the L2 regularization strength relative to the summed loss.

    Other labels and null IDs are ignored, and a document with conflicting labels is treated as toxic. If no features
    are selected, the model scores every text with the fraction of toxic examples, or 0 if there are no examples.
    """
    labels = (
        labels.where(col("toxic").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    labels, n_labels = materialize_with_count(
        labels.withColumn("toxic", col("toxic").cast("int"))
    )
    if n_labels > max_training_rows:
        labels, n_labels = materialize_with_count(
            labels.where(random_uniform(seed, "doc_id") < max_training_rows / n_labels)
        )
    examples = docs.select("doc_id", "text").join(
        hint_build_side(labels, n_labels), "doc_id"
    )
    examples, n_examples = materialize_with_count(
        examples.select("toxic", sanitized_text()).hint("rebalance")
    )

    ngrams, ratios = log_count_ratios(examples, min_evidence)
    if not len(ngrams):
        base_rate = examples.agg(avg("toxic")).first()[0] or 0.0
        with np.errstate(divide="ignore"):
            return ToxicityModel(
                ngrams, ratios, np.log(base_rate) - np.log1p(-base_rate)
            )

    def featurize_batch(texts: pa.Array) -> dict:
        features = _features(texts, ngrams)
        return {
            "features": _to_sparse_vectors(
                features, ratios[features.values], len(ngrams)
            )
        }

    vectors = materialize(
        map_slices(
            examples, "text", StructType().add("features", VectorUDT()), featurize_batch
        )
    )
    # Standardization would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        labelCol="toxic", regParam=penalty / n_examples, standardization=False
    )
    lr_model = estimator.setMaxIter(60).fit(vectors)
    return ToxicityModel(
        ngrams, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` label, in a single scan with no shuffle.

    ``predicted`` is 1 if the score is at least 0.5. Null and empty texts are scored from the bias alone, and long texts
    are not truncated. Null IDs are preserved, duplicate rows are each scored, and empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> dict:
        features = _features(texts, model.ngrams)
        log_odds = model.bias + np.bincount(
            features.rows(), model.weights[features.values], len(texts)
        )
        return {"score": np.exp(-np.logaddexp(0, -log_odds))}

    scores = map_slices(
        docs.select("doc_id", sanitized_text()), "text", "score double", score_batch
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def log_count_ratios(
    examples: DataFrame, min_evidence: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative hashed n-grams and their log-count ratios (toxic vs. non-toxic)."""
    counts = _count_ngrams_by_class(examples)
    ngrams = np.flatnonzero(counts.any(axis=0))
    counts = counts[:, ngrams].astype(np.float32)
    if not counts.any(axis=1).all():
        return ngrams[:0], np.zeros(0)
    # Smooth with one pseudo-count split in proportion to class size, which shrinks rare n-grams towards a ratio of 1.
    class_fractions = counts.sum(axis=1, keepdims=True) / counts.sum()
    (ratios,) = np.diff(np.log(counts / class_fractions + 1), axis=0)
    g_stats = 2 * (
        counts * np.log(np.maximum(counts, 1) / (class_fractions * counts.sum(axis=0)))
    ).sum(axis=0)
    candidates = np.flatnonzero(
        (g_stats >= min_evidence) & (np.abs(ratios) >= _MIN_LOG_RATIO)
    )
    selected = candidates[
        np.argsort(-g_stats[candidates], kind="stable")[:_MAX_FEATURES]
    ]
    return ngrams[selected], ratios[selected].astype(float)


def _count_ngrams_by_class(examples: DataFrame) -> np.ndarray:
    """Return a count matrix of shape (labels, hashed n-grams), counting each distinct word once per text.

    Each task sees a large fraction of all n-grams, so counts are shuffled as compressed matrix blocks instead of rows.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 2**_HASH_BITS), np.uint32)
        for batch in batches:
            for label in (0, 1):
                for texts in iter_text_slices(
                    batch["text"].filter(pc.equal(batch["toxic"], label))
                ):
                    ngrams, word_ids = _extract_word_ngrams(texts)
                    doc_freqs = np.bincount(word_ids.as_sets().values).astype(np.uint32)
                    np.add.at(counts[label], ngrams.values, ngrams.per_value(doc_freqs))
        blocks = [
            zlib.compress(block, 1) for block in counts.reshape(_COUNT_BLOCKS, -1)
        ]
        yield pa.record_batch({"block": np.arange(_COUNT_BLOCKS), "counts": blocks})

    def merge_counts(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(zlib.decompress(block.as_py()), np.uint32)
            for block in partials["counts"]
        )
        return pa.table({"block": partials["block"][:1], "counts": [total.tobytes()]})

    configure_arrow_batch_size(examples.sparkSession)
    schema = "block long, counts binary"
    totals = (
        examples.mapInArrow(count_partition, schema)
        .groupBy("block")
        .applyInArrow(merge_counts, schema)
        .toArrow()
    )
    return np.frombuffer(
        b"".join(totals.sort_by("block")["counts"].to_pylist()), np.uint32
    ).reshape(2, -1)


def _features(texts: pa.Array, selected_ngrams: np.ndarray) -> Ragged:
    """Return, for each text, the sorted indices into ``selected_ngrams`` of the n-grams it contains."""
    ngrams, word_ids = _extract_word_ngrams(texts)
    hash_to_index = np.full(2**_HASH_BITS, -1, np.int16)
    hash_to_index[selected_ngrams] = np.arange(len(selected_ngrams))
    indices = ngrams.mapped(hash_to_index)
    return indices.where(indices.values >= 0).joined(word_ids).as_sets()


def _extract_word_ngrams(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return the hashed n-grams of each distinct word (including punctuation) and the word IDs of each text."""
    words = lower_case_words(texts, character_class_mask(r"\S"))
    return character_ngrams(words.vocabulary, _NGRAM_ORDERS, _HASH_BITS), words.numbers


def _to_sparse_vectors(indices: Ragged, values: np.ndarray, size: int) -> pa.Array:
    """Build an Arrow array of MLlib sparse vectors in the ``VectorUDT`` storage format."""
    fields = [np.zeros(len(indices), np.int8), np.full(len(indices), size, np.int32)]
    fields += [
        indices.to_lists(pa.array(indices.values, pa.int32())),
        indices.to_lists(pa.array(values)),
    ]
    return pa.StructArray.from_arrays(
        fields, [field.name for field in to_arrow_type(VectorUDT.sqlType())]
    )
