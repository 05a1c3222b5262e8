"""Language identification with a byte-level recurrent neural network."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import from_binary, sizes_to_row_indices, concat_ranges
from panelcast.llm.byte_gru import PAD, ByteGru
from panelcast.llm.corpus import annotate_texts, text_or_empty

UNDETERMINED = "und"

RESULT_SCHEMA = "lang_pred string, score double, lang_share double"

# Texts are split into fixed-length segments so that long and short texts can be batched together.
SEGMENT_BYTES = 128
SEGMENTS_PER_PASS = 512

# Training takes an excerpt of this many characters at a random offset in each sampled document,
# then samples batches of shorter windows from the excerpts.
EXCERPT_CHARS = 512
WINDOW_BYTES = 48
WINDOWS_PER_STEP = 128
LEARNING_RATE = 0.05


def _build_byte_matrix(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Build a matrix with one column of ``length`` bytes per start offset, padded past its end."""
    positions = starts + np.arange(length)[:, None]
    return np.where(positions < ends, data.take(positions, mode="clip"), np.int16(PAD))


class LanguageModel:
    """A trained classifier and the language label of each of its classes."""

    def __init__(self, languages: list[str], network: ByteGru):
        self.languages, self.network = languages, network

    def predict(self, texts: pa.Array) -> pa.RecordBatch:
        """Classify every byte, then aggregate the probabilities and labels per text."""
        data, offsets = from_binary(texts.cast(pa.binary()), "u1")
        is_classifiable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            self.languages
        )
        sizes = np.where(is_classifiable, np.diff(offsets), 0)
        segment_counts = -(-sizes // SEGMENT_BYTES)
        text_idx = sizes_to_row_indices(segment_counts)
        starts = offsets[text_idx] + SEGMENT_BYTES * concat_ranges(0, segment_counts)

        # Column 0 is the "undetermined" class, selected only when no bytes were scored.
        prob_sums, votes = np.zeros((2, len(texts), 1 + len(self.languages)))
        for batch_start in range(0, len(text_idx), SEGMENTS_PER_PASS):
            batch = slice(batch_start, batch_start + SEGMENTS_PER_PASS)
            symbols = _build_byte_matrix(
                data, starts[batch], offsets[text_idx[batch] + 1], SEGMENT_BYTES
            )
            probs = self.network.probabilities(symbols)
            is_top_class = (probs == probs.max(axis=0)) & (symbols != PAD)
            np.add.at(prob_sums[:, 1:], text_idx[batch], probs.sum(axis=1).T)
            np.add.at(
                votes[:, 1:],
                text_idx[batch],
                is_top_class.sum(axis=1, dtype=np.int16).T,
            )

        predictions = prob_sums.argmax(axis=1)
        rows = np.arange(len(texts))
        byte_counts = np.maximum(sizes, 1)
        return pa.record_batch(
            {
                "lang_pred": pa.array([UNDETERMINED, *self.languages]).take(
                    predictions
                ),
                "score": np.round(prob_sums[rows, predictions] / byte_counts, 4),
                "lang_share": np.round(votes[rows, predictions] / byte_counts, 4),
            }
        )


def fit_language_model(
    labelled_docs: DataFrame,
    max_examples: int = 8000,
    max_languages: int = 256,
    hidden_size: int = 8,
    steps: int = 300,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on a sample of at most ``max_examples`` (``text``, ``lang``) rows.

    The sample is stratified evenly across the ``max_languages`` most frequent languages and is
    selected deterministically by text hash. Rows with a null language or no letters are dropped,
    and the sample is deduplicated. If no usable rows remain, the model has no languages. Increase
    ``hidden_size`` and ``steps`` when training on many languages.
    """
    examples = labelled_docs.select(
        F.col("lang").cast("string"), text_or_empty()
    ).dropna()
    lang_counts = (
        examples.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages)
    )
    sampling_rates = [
        (lang, max_examples / len(lang_counts) / count) for lang, count in lang_counts
    ]
    rate_by_lang = F.create_map(*map(F.lit, chain(*sampling_rates))).cast(
        "map<string, double>"
    )
    sample_hash = F.shiftrightunsigned(F.xxhash64("text", F.lit(seed)), 1)
    excerpt_start = F.pmod(
        "draw", F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1))
    )
    sample = (
        examples.withColumn("draw", sample_hash)
        .filter(
            (F.col("draw") < rate_by_lang[F.col("lang")] * 2.0**63)
            & F.col("text").rlike(r"\pL")
        )
        .withColumn(
            "text", F.substring("text", excerpt_start.cast("int") + 1, EXCERPT_CHARS)
        )
        .distinct()
        .orderBy(F.xxhash64("draw"), "lang")
        .limit(max_examples)
        .toArrow()
    )

    rng = np.random.default_rng(seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    network = ByteGru(len(languages), hidden_size, rng)
    data, offsets = from_binary(sample["text"].combine_chunks().cast(pa.binary()), "u1")

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        text_idx = rng.integers(len(sample), size=WINDOWS_PER_STEP)
        low = offsets[text_idx]
        high = offsets[text_idx + 1]
        starts = rng.integers(low, np.maximum(high - WINDOW_BYTES, low), endpoint=True)
        return _build_byte_matrix(data, starts, high, WINDOW_BYTES), labels[text_idx]

    if len(languages) > 1:
        network.train(sample_batch, steps, LEARNING_RATE)
    return LanguageModel(languages.tolist(), network)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row independently, using only its full text.

    Adds ``lang_pred``, ``score`` (its mean probability over all bytes) and ``lang_share`` (the
    fraction of bytes assigned to it, which is low for mixed-language texts). Null texts and texts
    without letters get ``und`` with zero scores, as do all texts if the model has no languages.
    Ties go to the language that sorts first.
    """
    return annotate_texts(docs, model.predict, RESULT_SCHEMA)
