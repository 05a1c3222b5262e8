"""Toxicity scoring with a weighted clause grammar and a lexicon learned from labels.

Insults differ by language and community, so they are learned in three steps: select candidate terms
that are far more frequent in toxic documents, drop redundant candidates with a sparse logistic
regression, and fit a second regression that calibrates the total weight of a document's matched
clauses into a probability. A term is a word, or a stem such as ``idio*``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import abuse_grammar as grammar
from panelcast.llm.batches import (
    sizes_to_bounds,
    from_lists,
    sizes_to_row_indices,
    find_run_starts,
    slice_batches,
    to_lists,
)
from panelcast.llm.corpus import annotate_texts, doc_id, materialize, text_or_empty
from panelcast.llm.words import Words

RESULT_SCHEMA = (
    "score double, predicted int, evidence double, density double, n_clauses bigint, "
    "worst_clause string"
)

STEM_LETTERS = (4, 6)

# A candidate term must be at least this many times as frequent in toxic documents as in clean ones.
MIN_LIFT = 6.0

# Priors, used as is without labels: the log-odds of a seed insult and the calibration coefficients.
# With these, a single targeted insult is classified as toxic and an untargeted one is not.
SEED_WEIGHT = 3.0
PRIOR_COEFFICIENTS = (-3.2, 4.0, 0.0)

_CLAUSE_ENDS = bytes(byte in b".!?;\n" for byte in range(256))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _build_design_matrix(evidence: np.ndarray, density: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(density)]
    )


def _extract_terms(distinct_words: pa.Array) -> list[pa.Array]:
    """Return the words, then one array of stems per stem length (null where a word is too short)."""
    words = distinct_words.view(pa.string())
    lengths = pc.utf8_length(words)
    term_arrays = [words]
    for size in STEM_LETTERS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, size), "*", ""
        )
        term_arrays.append(pc.if_else(pc.greater_equal(lengths, size), stems, None))
    return term_arrays


def _find_term_indices(terms: pa.Array, lexicon: list[str]) -> np.ndarray:
    """Return the index of each term in ``lexicon``, or -1 if it is missing."""
    return pc.index_in(terms, pa.array(lexicon, pa.string())).fill_null(-1).to_numpy()


def _extract_term_occurrences(
    texts: pa.Array,
) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
    """Return the vocabulary's terms and the distinct (text, word) index pairs, sorted by text."""
    words = Words.folded(texts)
    vocab, word_ids = words.vocabulary()
    pairs = np.sort(words.owners() << 32 | word_ids)
    pairs = pairs[find_run_starts(pairs)]
    return _extract_terms(vocab), pairs >> 32, pairs & 0xFFFFFFFF


class ToxicityModel:
    """Toxicity classifier defined by insult log-odds, cue words and calibration coefficients."""

    def __init__(
        self,
        insults: Mapping[str, float] | None = None,
        coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS,
        cues: Mapping[int, str] = grammar.CUES,
    ):
        seeds = dict.fromkeys(grammar.SEED_INSULTS.split(), SEED_WEIGHT)
        self.insults = dict(seeds if insults is None else insults)
        self.coefficients = coefficients
        self.classes = {
            word: symbol for symbol, words in cues.items() for word in words.split()
        }
        self.machine = grammar.build_abuse_grammar()

    def predict(self, texts: pa.Array) -> pa.RecordBatch:
        """Score texts by running the grammar on each clause containing an insult or violent verb."""
        words = Words.folded(texts)
        symbols, strengths = self._classify(words)
        delimiters = np.flatnonzero(
            np.frombuffer(words.raw.translate(_CLAUSE_ENDS), bool)
        )
        bounds = np.sort(
            np.concatenate([words.bounds, np.searchsorted(words.starts, delimiters)])
        )
        clauses = np.unique(np.searchsorted(bounds, np.flatnonzero(strengths), "right"))
        starts = bounds[clauses - 1]
        ends = bounds[clauses]
        weights = np.array(
            [
                self.machine.score(
                    symbols[start:end].tolist(), strengths[start:end].tolist()
                )
                for start, end in zip(starts, ends, strict=True)
            ]
        )

        text_ids = np.searchsorted(words.bounds, starts, "right") - 1
        evidence = np.bincount(text_ids, weights, len(texts)).astype(float)
        density = 100 * evidence / (words.counts + 100)
        score = _logistic(
            _build_design_matrix(evidence, density) @ self.coefficients
        ).round(9)
        matched = np.flatnonzero(weights)
        matched = matched[np.lexsort((-weights[matched], text_ids[matched]))]
        worst = matched[find_run_starts(text_ids[matched])]
        excerpts = dict(
            zip(
                text_ids[worst],
                words.stretches(starts[worst], ends[worst]),
                strict=True,
            )
        )
        return pa.record_batch(
            {
                "score": score,
                "predicted": (score >= 0.5).astype(np.int32),
                "evidence": evidence,
                "density": density,
                "n_clauses": np.bincount(text_ids[matched], minlength=len(texts)),
                "worst_clause": pa.array(
                    map(excerpts.get, range(len(texts))), pa.string()
                ),
            }
        )

    def _classify(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's grammar symbol and its strength from 0 to 1."""
        vocab, word_ids = words.vocabulary()
        term_arrays = _extract_terms(vocab)
        lexicon = list(self.insults)
        log_odds = np.array([*self.insults.values(), 0.0])
        insult_scores = -np.expm1(
            -sum(log_odds[_find_term_indices(terms, lexicon)] for terms in term_arrays)
        )
        cue_symbols = np.array([*self.classes.values(), grammar.OTHER])
        symbols = cue_symbols[_find_term_indices(term_arrays[0], list(self.classes))]
        symbols[(symbols == grammar.OTHER) & (insult_scores > 0)] = grammar.INSULT
        strengths = np.where(
            symbols == grammar.INSULT, insult_scores, symbols == grammar.VIOLENCE
        )
        return symbols[word_ids], strengths[word_ids]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row independently, using only its full text.

    Adds ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5), ``evidence`` (the total
    weight of matched clauses), its ``density`` per hundred words, ``n_clauses`` and the lowercased
    ``worst_clause`` (ties go to the first). Null and empty texts have no clauses, and get the same
    low score as any other text without a match.
    """
    return annotate_texts(docs, model.predict, RESULT_SCHEMA)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 5000,
) -> ToxicityModel:
    """Fit a model on a sample of up to ``max_examples`` of the ``labels`` (``doc_id``, ``toxic``).

    Null ids, null labels and labels without a document are ignored. Texts are deduplicated and
    count as toxic if any of their labels is toxic. Unless both classes are present, the model keeps
    its seed insults and prior calibration.
    """
    sampled_labels = (
        labels.select(doc_id(), (F.col("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = materialize(
        docs.select(doc_id(), text_or_empty())
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    counts = materialize(
        examples.mapInArrow(_count_terms, "term string, toxic double, clean double")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    n_toxic, n_clean, n_terms = counts.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    if not n_toxic or not n_clean:
        return ToxicityModel()
    candidates = _candidates(counts, n_toxic / (n_toxic + n_clean), n_terms).take(
        max_terms
    )
    insults = _fit_term_weights(examples, [row.term for row in candidates])
    uncalibrated = score_toxicity(examples, ToxicityModel(insults))
    scored = _collect_sorted_examples(uncalibrated, "evidence", "density")
    design = _build_design_matrix(
        scored["evidence"].to_numpy(), scored["density"].to_numpy()
    )
    return ToxicityModel(insults, _calibrate(design, scored["toxic"].to_numpy()))


def _collect_sorted_examples(examples: DataFrame, *columns: str) -> pa.Table:
    """Collect the bounded sample's labels and ``columns`` in a partition-independent order."""
    keyed = examples.select(F.xxhash64("text").alias("key"), "toxic", *columns)
    return keyed.toArrow().sort_by("key")


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count term occurrences in toxic and clean texts, counting each word once per text."""
    for batch in slice_batches(batches, budget=4 * 1024**2):
        term_arrays, text_ids, word_ids = _extract_term_occurrences(batch["text"])
        toxic = np.bincount(word_ids, np.asarray(batch["toxic"])[text_ids]).astype(
            float
        )
        clean = np.bincount(word_ids) - toxic
        for terms in term_arrays:
            counts = pa.table(
                {"term": terms, "toxic": toxic, "clean": clean}
            ).drop_null()
            sums = counts.group_by("term", False).aggregate(
                [("toxic", "sum"), ("clean", "sum")]
            )
            yield from sums.rename_columns(["term", "toxic", "clean"]).to_batches()


def _candidates(counts: DataFrame, toxic_share: float, n_terms: int) -> DataFrame:
    """Select terms significantly associated with toxic texts, highest likelihood ratio first."""
    toxic, clean = F.col("toxic"), F.col("clean")
    term_toxic_share = toxic / (toxic + clean)
    log_likelihood_ratio = toxic * F.log(term_toxic_share / toxic_share) + F.coalesce(
        clean * F.log((1 - term_toxic_share) / (1 - toxic_share)), F.lit(0.0)
    )
    return (
        counts.filter(toxic / toxic_share >= MIN_LIFT * (clean + 1) / (1 - toxic_share))
        .filter(log_likelihood_ratio >= math.log(n_terms))
        .orderBy(log_likelihood_ratio.desc(), "term")
    )


def _fit_term_weights(examples: DataFrame, candidates: list[str]) -> dict[str, float]:
    """Fit a non-negative elastic-net logistic regression of the labels on term occurrences."""
    seeds = set(grammar.SEED_INSULTS.split())
    terms = sorted({*candidates, *seeds})

    def find_terms(texts: pa.Array) -> pa.RecordBatch:
        term_arrays, text_ids, word_ids = _extract_term_occurrences(texts)
        indices = np.column_stack(
            [_find_term_indices(array, terms) for array in term_arrays]
        )[word_ids]
        sizes = np.bincount(text_ids[np.nonzero(indices >= 0)[0]], minlength=len(texts))
        return pa.record_batch(
            {"uses": to_lists(indices[indices >= 0], sizes_to_bounds(sizes))}
        )

    sample = _collect_sorted_examples(
        annotate_texts(examples, find_terms, "uses array<int>"), "uses"
    )
    occurrences, bounds = from_lists(sample["uses"].combine_chunks())
    term_ids = occurrences.to_numpy()
    text_ids = sizes_to_row_indices(np.diff(bounds))
    labels = sample["toxic"].to_numpy()

    # Seed terms are regularised towards their prior weight. Only other terms get an L1 penalty.
    prior = np.array([SEED_WEIGHT * (term in seeds) for term in terms])
    l1_penalty = (prior == 0) * 0.5
    weights, bias, squared_grads = prior.copy(), -3.0, np.full(len(terms), 1e-9)
    for _ in range(400):
        probs = _logistic(bias + np.bincount(text_ids, weights[term_ids], len(labels)))
        errors = probs - labels
        gradient = (
            np.bincount(term_ids, errors[text_ids], len(terms))
            + l1_penalty
            + 0.1 * (weights - prior)
        )
        squared_grads = 0.9 * squared_grads + gradient**2
        weights = np.maximum(weights - 0.2 * gradient / np.sqrt(squared_grads + 1), 0)
        bias -= np.clip(errors.sum() / (probs @ (1 - probs) + 1), -1, 1) / 2
    return {
        term: float(weight)
        for term, weight in zip(terms, weights, strict=True)
        if weight
    }


def _calibrate(
    design: np.ndarray, labels: np.ndarray, ridge: float = 0.1
) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, regularised towards the prior."""
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(100):
        probs = _logistic(design @ coefficients)
        gradient = design.T @ (probs - labels) + ridge * (
            coefficients - PRIOR_COEFFICIENTS
        )
        hessian = (design.T * (probs * (1 - probs))) @ design + ridge * np.eye(
            len(gradient)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max(), 1)
    return tuple(coefficients.tolist())
