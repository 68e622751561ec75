"""Language identification: sparse multinomial logistic regression on TF-IDF weighted character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted on a bounded sample of them
with FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most weights at exactly zero. Part of
the sample is held out to calibrate the predicted probabilities with temperature scaling.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfline.llm.documents import text_or_empty
from shelfline.llm.folding import SPACE, TEXT_END, normalize_texts
from shelfline.llm.workers import (
    Batches,
    map_batches,
    prepare_workers,
    find_run_starts,
    split_text_batches,
)

UNDETERMINED = "und"

_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_SLICE_BYTES = 1 << 17
# The odd number closest to 2^32 divided by the golden ratio, for multiplicative hashing.
_GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B1)
_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "feature": pa.int64(),
        "n_rows": pa.int64(),
        "n_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at `sample_rows` untruncated texts and about `sample_chars` characters."""

    sample_rows: int = 8_000
    sample_chars: int = 16_000_000
    max_languages: int = 256
    epochs: int = 4
    batch_rows: int = 16
    learning_rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.02
    calibration_share: float = 0.2


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per text and entries sorted by row."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def weighted(self, idf: np.ndarray) -> "Features":
        """Convert counts to L2-normalized TF-IDF vectors."""
        values = (1 + np.log(self.values, dtype=np.float32)) * idf.take(self.columns)
        norms = np.sqrt(self._row_sums(values * values))
        return self._replace(values=values / np.maximum(norms, 1e-30).take(self.rows))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of `weights`, which has one row per language."""
        return np.stack(
            [self._row_sums(row.take(self.columns) * self.values) for row in weights],
            axis=1,
        )

    def _row_sums(self, terms: np.ndarray) -> np.ndarray:
        bounds = np.searchsorted(
            self.rows, np.arange(self.n_rows + 1, dtype=self.rows.dtype)
        )
        is_nonempty = bounds[:-1] < bounds[1:]
        sums = np.zeros(self.n_rows, terms.dtype)
        sums[is_nonempty] = np.add.reduceat(terms, bounds[:-1][is_nonempty])
        return sums


def count_ngrams(texts: Sequence[str]) -> Features:
    """Normalize each text to lowercase words and count its hashed character n-grams of length 1 to 3."""
    normalized = normalize_texts(texts, "LM")
    symbols = normalized.symbols
    key_dtype = np.uint32 if len(texts) < 1 << (32 - _FEATURE_BITS) else np.uint64
    row_base = np.repeat(
        np.arange(len(texts), dtype=key_dtype) << _FEATURE_BITS,
        np.diff(normalized.starts),
    )
    hashes = np.zeros_like(symbols)
    within_text = np.ones(len(symbols), bool)
    keys = []
    for shift in range(_MAX_NGRAM_LENGTH):
        last_chars = symbols[shift:]
        hashes = (
            (hashes ^ hashes >> 15)[: len(last_chars)] + last_chars
        ) * _GOLDEN_RATIO_MULTIPLIER
        within_text = within_text[: len(last_chars)] & (last_chars != TEXT_END)
        is_valid = within_text if shift else within_text & (last_chars != SPACE)
        keys.append(
            (row_base[: len(last_chars)] | hashes >> (32 - _FEATURE_BITS))[is_valid]
        )
    keys = np.sort(np.concatenate(keys))
    starts = find_run_starts(keys)
    distinct = keys.take(starts)
    rows = (distinct >> _FEATURE_BITS).astype(np.int32)
    columns = (distinct & (_N_FEATURES - 1)).astype(np.int32)
    return Features(len(texts), rows, columns, np.diff(starts, append=len(keys)))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. Its size is bounded by the number of hashed features times `TrainingConfig.max_languages`."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: Sequence[str]) -> list[tuple[str, float]]:
        """Return each text's most likely language and its probability. Ties go to the first language in sort order."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        probs = _softmax(
            count_ngrams(texts).weighted(self.idf).times(self.weights)
            / self.temperature
        )
        return [
            (
                (self.languages[best], prob)
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0)
            )
            for text, best, prob in zip(
                texts, probs.argmax(axis=1), probs.max(axis=1).tolist(), strict=True
            )
        ]


def train(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Train a classifier on `text` and `lang`, ignoring rows with a null `lang` or no letters.

    The sample is deduplicated and stratified with an equal quota per language; a language below its quota
    contributes all its texts. Sampling is independent of ids and row order. With no usable rows, the model is empty.
    """
    labelled = docs.select(text_or_empty(), F.col("lang").cast("string")).where(
        F.isnotnull("lang") & _has_letter()
    )
    sizes, idf = _corpus_statistics(labelled, config.max_languages)
    if not sizes:
        return LanguageModel((), np.empty(0), np.empty(0), 1.0)

    languages = tuple(sorted(sizes))
    sample = _balanced_sample(labelled, sizes, config)
    n_train = len(sample) - int(len(sample) * config.calibration_share)

    def build_mini_batches(rows: pa.Table) -> list[tuple[Features, np.ndarray]]:
        return [
            (
                count_ngrams(batch["text"].to_pylist()).weighted(idf),
                _one_hot(batch["lang"].to_pylist(), languages),
            )
            for batch in rows.to_batches(config.batch_rows)
            if len(batch)
        ]

    weights = _fit_ftrl(build_mini_batches(sample[:n_train]), len(languages), config)
    return LanguageModel(
        languages,
        idf,
        weights,
        _fit_temperature(build_mini_batches(sample[n_train:]), weights),
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _one_hot(labels: list[str], languages: tuple[str, ...]) -> np.ndarray:
    return np.eye(len(languages))[[languages.index(label) for label in labels]]


def _corpus_statistics(
    labelled: DataFrame, max_languages: int
) -> tuple[dict[str, tuple[int, int]], np.ndarray]:
    """Return row and character counts per language, and the smoothed IDF per feature (zero if unseen).

    Both are computed in a single scan. Each task emits one partial aggregate per language and one per feature.
    """

    def count_partition(batches: Batches) -> Batches:
        doc_freqs = np.zeros(_N_FEATURES, np.int64)
        row_counts, char_counts = Counter(), Counter()
        for batch in split_text_batches(batches, _SLICE_BYTES):
            texts = batch["text"].to_pylist()
            np.add.at(doc_freqs, count_ngrams(texts).columns, 1)
            for language, text in zip(batch["lang"].to_pylist(), texts, strict=True):
                row_counts[language] += 1
                char_counts[language] += len(text)
        feature_rows = [
            {"feature": feature, "n_rows": doc_freqs[feature]}
            for feature in np.flatnonzero(doc_freqs)
        ]
        lang_rows = [
            {"lang": lang, "n_rows": row_counts[lang], "n_chars": char_counts[lang]}
            for lang in row_counts
        ]
        yield pa.RecordBatch.from_pylist(feature_rows + lang_rows, _COUNTS_SCHEMA)

    partial_counts = map_batches(
        labelled, count_partition, from_arrow_schema(_COUNTS_SCHEMA)
    )
    sums = partial_counts.groupBy("lang", "feature").agg(
        *[F.sum(name).alias(name) for name in ("n_rows", "n_chars")]
    )
    totals = sums.limit(_N_FEATURES + max_languages + 1).toArrow()
    by_language, by_feature = (
        totals.filter(totals[key].is_valid()) for key in ("lang", "feature")
    )
    if len(by_language) > max_languages:
        raise ValueError(
            f"the labels name more than max_languages = {max_languages} languages"
        )

    idf = np.zeros(_N_FEATURES, np.float32)
    n_documents = by_language["n_rows"].to_numpy().sum()
    idf[by_feature["feature"].to_numpy()] = 1 + np.log(
        (1 + n_documents) / (1 + by_feature["n_rows"].to_numpy())
    )
    return {
        row["lang"]: (row["n_rows"], row["n_chars"]) for row in by_language.to_pylist()
    }, idf


def _balanced_sample(
    labelled: DataFrame, sizes: dict[str, tuple[int, int]], config: TrainingConfig
) -> pa.Table:
    """Return a shuffled, stratified sample with one row per language first, so no language is entirely held out."""
    row_quota = config.sample_rows / len(sizes)
    char_quota = config.sample_chars / len(sizes)
    fractions = {
        lang: min(1.0, row_quota / n_rows, char_quota / n_chars)
        for lang, (n_rows, n_chars) in sizes.items()
    }
    fraction = F.map_from_arrays(
        F.lit(list(fractions)), F.lit(list(fractions.values()))
    )[F.col("lang")]
    sample_key = (
        F.shiftrightunsigned(F.xxhash64("text", "lang"), 11) / float(1 << 53) / fraction
    )
    candidates = (
        labelled.select(sample_key.alias("draw"), "lang", "text")
        .where("draw < 1")
        .distinct()
    )
    sample = candidates.orderBy("draw").limit(config.sample_rows).toArrow()
    _, first_idx = np.unique(sample["lang"].to_pylist(), return_index=True)
    return sample.take(
        np.concatenate([first_idx, np.delete(np.arange(len(sample)), first_idx)])
    ).combine_chunks()


def _fit_ftrl(
    batches: list[tuple[Features, np.ndarray]], n_languages: int, config: TrainingConfig
) -> np.ndarray:
    """Fit weights with FTRL-Proximal and per-coordinate learning rates. Each step updates only its batch's features."""
    linear = np.zeros((n_languages, _N_FEATURES), np.float32)
    squared_gradients = np.zeros_like(linear)

    def compute_weights(columns: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = np.sign(linear[:, columns]) * np.maximum(
            np.abs(linear[:, columns]) - config.l1, 0
        )
        inverse_lr = (
            config.smoothing + np.sqrt(squared_gradients[:, columns])
        ) / config.learning_rate
        return -soft_thresholded / (inverse_lr + config.l2)

    for features, labels in batches * config.epochs:
        active, columns = np.unique(features.columns, return_inverse=True)
        weights = compute_weights(active)
        errors = _softmax(features._replace(columns=columns).times(weights)) - labels
        gradient = np.stack(
            [
                np.bincount(columns, error.take(features.rows) * features.values)
                for error in errors.T
            ]
        )
        old_sum = squared_gradients[:, active]
        squared_gradients[:, active] = new_sum = old_sum + gradient**2
        linear[:, active] += (
            gradient
            - (np.sqrt(new_sum) - np.sqrt(old_sum)) / config.learning_rate * weights
        )
    return compute_weights(slice(None))


def _fit_temperature(
    batches: list[tuple[Features, np.ndarray]], weights: np.ndarray
) -> float:
    """Find the temperature that minimizes log loss. Platt's label smoothing keeps it above zero on separable data."""
    if not batches:
        return 1.0
    logits = np.concatenate([features.times(weights) for features, _ in batches])
    labels = np.concatenate([labels for _, labels in batches])
    targets = (labels * len(labels) + 1 / labels.shape[1]) / (len(labels) + 1)

    def log_loss(temperature: float) -> float:
        return -np.sum(targets * np.log(_softmax(logits / temperature) + 1e-300))

    return float(min(np.geomspace(0.02, 50, 200), key=log_loss))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        batches = split_text_batches([pa.record_batch({"text": texts})], _SLICE_BYTES)
        predictions = [
            pred
            for batch in batches
            for pred in broadcast_model.value.predict(batch["text"].to_pylist())
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return predict(text_or_empty())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its probability `score` without a shuffle. Predictions depend only on the full `text`.

    Texts that are null or contain no letters get `und` with a score of 0, as do all texts if the model is empty.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of `languages` (default: all the model's languages) with at least `min_score`.

    Rows are returned unchanged. An empty model cannot classify, so it only drops texts that contain no letters.
    """
    if not model.languages:
        return docs.where(_has_letter())
    prediction = _predict_language(docs, model)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
