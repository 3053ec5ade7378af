"""Language identification for mixed-language text: filter candidates by script, then label spans with Viterbi."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, when

from fitloom.functions.draws import DEFAULT_SEED, random_uniform
from fitloom.llm.documents import (
    map_slices,
    configure_arrow_batch_size,
    iter_text_slices,
    sanitized_text,
)
from fitloom.llm.ragged import Ragged
from fitloom.llm.scripts import N_SCRIPTS, script_table
from fitloom.llm.viterbi import find_best_paths
from fitloom.llm.words import (
    WordBatch,
    character_ngrams,
    character_class_mask,
    lower_case_words,
)

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MAX_ROWS_PER_LANGUAGE = 50_000
MAX_LANGUAGES = 200

_NGRAM_ORDERS = (1, 2, 3, 4)
_HASH_BITS = 17
_MIN_SCRIPT_SHARE = 0.01
_POOLED_SHARE = 0.01
_SLICE_BYTES_TIMES_LANGUAGES = 2**23


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed character n-grams, and the scripts each language uses."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray

    @property
    def slice_bytes(self) -> int:
        """Bytes of text to label per slice, chosen to bound the size of the language-by-word score matrix."""
        return _SLICE_BYTES_TIMES_LANGUAGES // max(len(self.languages), 4)


def fit_languages(
    docs: DataFrame,
    max_rows_per_language: int = MAX_ROWS_PER_LANGUAGE,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with no language or no letters.

    Languages with more than ``max_rows_per_language`` rows are randomly downsampled to approximately that size.
    """
    labelled = docs.select("doc_id", "lang", "text").where(col("lang") != UNDETERMINED)
    row_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model can hold at most {MAX_LANGUAGES} languages")
    sample_rate = lit(1.0)
    for language, n_rows in row_counts:
        sample_rate = when(
            col("lang") == language, max_rows_per_language / n_rows
        ).otherwise(sample_rate)
    examples = labelled.where(
        random_uniform(seed, "doc_id", "text") < sample_rate
    ).select("lang", sanitized_text())
    configure_arrow_batch_size(docs.sparkSession)
    partial_counts = examples.mapInArrow(
        _count_features, "lang string, feature long, count double"
    )
    names, features, totals = (
        partial_counts.groupBy("lang", "feature").sum("count").toArrow().columns
    )

    languages = sorted(names.unique().to_pylist())
    counts = np.zeros((len(languages), N_SCRIPTS + 2**_HASH_BITS), np.float32)
    counts[
        pc.index_in(names, pa.array(languages, pa.string())).to_numpy(),
        features.to_numpy(),
    ] = totals.to_numpy()
    script_freqs, ngram_freqs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [N_SCRIPTS])
    )
    # Smooth with the cross-language mean instead of a pseudo-count to avoid bias from unequal sample sizes.
    mean_freqs = ngram_freqs.sum(axis=0) / max(len(languages), 1)
    freq_ratios = np.divide(
        ngram_freqs, mean_freqs, out=np.ones_like(ngram_freqs), where=mean_freqs > 0
    )
    return LanguageModel(
        languages,
        np.log(freq_ratios + _POOLED_SHARE),
        script_freqs >= _MIN_SCRIPT_SHARE,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``spans`` for each row, in a single scan with no shuffle.

    ``spans`` lists the ``start``, ``end`` (in code points) and ``lang`` of each run of same-language words. Switching
    language costs ``switch_penalty`` in log-probability. ``lang_pred`` is the language covering the most letters.
    ``score`` is its fraction of all letters multiplied by its probability on those words. Letters in unknown scripts
    are not attributed to any language.

    Null texts and texts with no letters get ``und``, a score of 0 and no spans, as do all texts if the model is empty.
    Ties are broken by language sort order. Long texts are not truncated. Null ids pass through, duplicate rows are
    labelled independently, and empty input produces empty output.
    """
    schema = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
    texts = docs.select("doc_id", sanitized_text())
    return map_slices(
        texts,
        "text",
        schema,
        lambda batch: _label(batch, model, switch_penalty),
        model.slice_bytes,
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Filter to rows with an ``identify_languages`` score of at least ``min_score``, preserving all columns.

    An empty model cannot score texts, so in that case only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.where(sanitized_text().rlike(r"\p{L}"))

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch, model.slice_bytes):
                yield pa.array(_label(texts, model, switch_penalty)["score"])

    configure_arrow_batch_size(docs.sparkSession)
    return docs.where(score(sanitized_text()) >= min_score)


def _label(texts: pa.Array, model: LanguageModel, switch_penalty: float) -> dict:
    n_texts = len(texts)
    n_languages = len(model.languages)
    words = lower_case_words(texts, script_table())
    if not n_languages or not len(words.vocabulary):
        return {
            "lang_pred": [UNDETERMINED] * n_texts,
            "score": np.zeros(n_texts),
            "spans": [[]] * n_texts,
        }
    letter_counts = words.vocabulary.mapped(character_class_mask(r"\p{L}")).sums()
    scores, is_scored = _score_words(words.vocabulary, letter_counts > 0, model)
    labels = find_best_paths(scores, words.numbers, switch_penalty)
    word_ids = words.numbers.values

    span_starts = np.flatnonzero(
        np.diff(words.numbers.rows() * n_languages + labels, prepend=-1)
    )
    span_text = words.text_of(span_starts)
    span_language = labels[span_starts]
    coverage = np.zeros((n_texts, n_languages))
    np.add.at(
        coverage,
        (span_text, span_language),
        np.add.reduceat((letter_counts * is_scored)[word_ids], span_starts),
    )
    main_language = coverage.argmax(axis=1)
    n_letters = words.numbers.mapped(letter_counts).sums()

    log_scores = np.zeros_like(coverage)
    is_main = span_language == main_language[span_text]
    span_scores = np.add.reduceat(scores.take(word_ids, axis=1), span_starts, axis=1).T
    np.add.at(log_scores, span_text[is_main], span_scores[is_main])
    confidence = np.exp(
        log_scores[np.arange(n_texts), main_language]
        - np.logaddexp.reduce(log_scores, axis=1)
    )

    names = pa.array([*model.languages, UNDETERMINED])
    has_letters = n_letters[span_text] > 0
    return {
        "lang_pred": names.take(np.where(n_letters > 0, main_language, n_languages)),
        "score": confidence * coverage.max(axis=1) / np.maximum(n_letters, 1),
        "spans": _build_span_lists(
            words, span_starts, names.take(span_language), has_letters
        ),
    }


def _score_words(
    vocabulary: Ragged, has_letter: np.ndarray, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return a language-by-word matrix of log-probabilities, with -inf where a language does not use the word's script.

    Also returns a mask of scored words. Words with no letters or in an unknown script get 0 for every language.
    """
    ngrams = character_ngrams(vocabulary, _NGRAM_ORDERS, _HASH_BITS)
    indices = ngrams.values.astype(np.intp)
    totals = np.stack(
        [
            np.add.reduceat(table.take(indices), ngrams.offsets[:-1])
            for table in model.log_probabilities
        ]
    )
    is_candidate = model.uses_script[:, _get_word_scripts(vocabulary)]
    is_scored = is_candidate.any(axis=0) & has_letter
    # Each character appears in n-grams of every order, so divide by the number of orders to avoid overcounting.
    return (
        np.where(
            is_scored, np.where(is_candidate, totals / len(_NGRAM_ORDERS), -np.inf), 0
        ),
        is_scored,
    )


def _get_word_scripts(vocabulary: Ragged) -> np.ndarray:
    return script_table()[vocabulary.values[vocabulary.offsets[:-1]]]


def _build_span_lists(
    words: WordBatch, first_words: np.ndarray, languages: pa.Array, mask: np.ndarray
) -> pa.Array:
    """Group the spans selected by ``mask`` by text. Each span ends at the word before the next span in the batch."""
    last_words = np.append(first_words[1:], len(words.numbers.values)) - 1
    fields = [words.bounds(first_words)[0], words.bounds(last_words)[1], languages]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"]).filter(mask)
    return pa.ListArray.from_arrays(
        np.searchsorted(first_words[mask], words.numbers.offsets), spans
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-language feature counts for one partition: word counts by script, followed by n-gram counts."""
    totals = defaultdict(lambda: np.zeros(N_SCRIPTS + 2**_HASH_BITS))
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = lower_case_words(texts, script_table())
                vocabulary = words.vocabulary
                freqs = np.bincount(words.numbers.values).astype(float)
                ngrams = character_ngrams(vocabulary, _NGRAM_ORDERS, _HASH_BITS)
                totals[language][:N_SCRIPTS] += np.bincount(
                    _get_word_scripts(vocabulary), freqs, N_SCRIPTS
                )
                totals[language][N_SCRIPTS:] += np.bincount(
                    ngrams.values, ngrams.per_value(freqs), 2**_HASH_BITS
                )
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(nonzero)),
                "feature": nonzero,
                "count": counts[nonzero],
            }
        )
