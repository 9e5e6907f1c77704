"""Language identification for monolingual and multilingual documents.

Each word is assumed to come from one language, with a likelihood given by its byte n-grams.
Expectation-maximisation (EM) estimates the document's language proportions. A language is added to
the document's set only if it improves the likelihood by more than a penalty (based on Lui, Lau and
Baldwin, "Automatic Detection and Language Identification of Multilingual Documents", 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from practice_marts.llm.blocks import (
    BLOCK_BYTES,
    TokenizedBlock,
    block_slices,
    lengths_to_offsets,
    offsets_to_run_ids,
    map_blocks,
    prepare_tasks,
    get_bytes_and_offsets,
)
from practice_marts.llm.columns import (
    temp_column_name,
    sanitize_text,
    with_column_computed_once,
    with_struct_fields,
)

UNDETERMINED = "und"
MOST_LANGUAGES = 1024

# A model is capped at 2**22 cells (16 MB), so more languages means fewer n-gram hash buckets.
_CELL_BITS = 22
_BUCKET_BITS = 18
_MAX_NGRAM_ORDER = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Interpolation weight of the pooled distribution in each language's n-gram probabilities.
_SMOOTHING = 0.01
# Cap on how much a single word, such as a name, can lower a language's log-likelihood.
_MAX_EVIDENCE = 20.0
_EM_STEPS = 12
_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())

_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        (
            "languages",
            pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])),
        ),
    ]
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors (document shares) and n-gram log-odds against a uniform baseline."""

    languages: list[str]
    log_priors: np.ndarray
    log_odds: np.ndarray

    def word_scores(self, normalised_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihoods by language and word, relative to each word's best language.

        Also returns a mask of recognised words: those that beat the uniform baseline in some
        language. Other words, such as those in an unknown script, score 0 for every language.
        """
        scores = np.zeros((len(self.languages), len(normalised_words)), np.float32)
        for word_ids, buckets in _hash_ngrams(
            normalised_words, self.log_odds.shape[1].bit_length() - 1
        ):
            for language_scores, log_odds in zip(scores, self.log_odds):
                language_scores += np.bincount(
                    word_ids, log_odds[buckets], len(normalised_words)
                )
        max_scores = scores.max(axis=0)
        # Every n-gram order covers the same letters, so average the orders to avoid overcounting.
        return (
            np.maximum((scores - max_scores) / _MAX_NGRAM_ORDER, -_MAX_EVIDENCE)
            * (max_scores > 0),
            max_scores > 0,
        )


def train_language_model(labelled_docs: DataFrame) -> LanguageModel:
    """Train a model by counting the n-grams of each full ``text``, grouped by ``lang``.

    Rows with no label or no letters contribute no n-grams; duplicate rows count each time. With no
    usable rows, the model has no languages. Raises ``ValueError`` if there are more than
    ``MOST_LANGUAGES`` distinct labels.
    """
    training_df = labelled_docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    training_df = training_df.filter(F.col("lang").isNotNull())
    doc_counts = dict(
        training_df.groupBy("lang").count().limit(MOST_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MOST_LANGUAGES:
        raise ValueError(f"lang has more than {MOST_LANGUAGES} values")
    languages = sorted(doc_counts)
    bucket_bits = min(_BUCKET_BITS, _CELL_BITS - (len(languages) - 1).bit_length())

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), 2**bucket_bits))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                totals[languages.index(language.as_py())] += _count_ngrams(
                    texts, bucket_bits
                )
        cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": cells, "n": totals.flat[cells].astype(np.int64)})

    prepare_tasks(training_df.sparkSession)
    cell_counts = (
        training_df.mapInArrow(count_partition_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), 2**bucket_bits))
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()

    has_ngrams = counts.any(axis=1)
    languages = [
        language for language, is_trained in zip(languages, has_ngrams) if is_trained
    ]
    ngram_probs = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
    pooled_probs = (ngram_probs.sum(axis=0) + 2.0**-bucket_bits) / (len(languages) + 1)
    prior_counts = np.array([doc_counts[language] for language in languages], float)
    log_odds = np.log(
        ((1 - _SMOOTHING) * ngram_probs + _SMOOTHING * pooled_probs) * 2**bucket_bits
    )
    return LanguageModel(
        languages,
        np.log(prior_counts / prior_counts.sum()),
        log_odds.astype(np.float32),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Add language predictions based only on each document's full ``text``.

    ``languages`` lists the selected languages with their shares of the text, largest first, and
    ``lang_pred`` is the top one. ``score``, from 0 to 1, is the product of the top language's share,
    its probability against the unselected languages, and the share of text the model recognises.
    Each additional language must improve the log-likelihood by ``penalty`` times the log of the
    word count. Ties go to the language with more training documents, then are broken by name.

    Text that is null, empty or has no letters gets ``und``, a score of 0 and no languages, as does
    all text if the model has no languages. Duplicate rows are kept, and empty input produces empty
    output. Existing columns with the three output names are overwritten; others pass through.
    """
    return with_struct_fields(docs, _prediction_column(docs, model, penalty))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    wanted: list[str] | None = None,
    penalty: float = 2.0,
) -> DataFrame:
    """Keep rows whose language scores at least ``min_score`` and is in ``wanted`` (None for any).

    Rows are returned unchanged. Those ``identify_languages`` leaves undetermined are always dropped.
    """
    temp_col = temp_column_name()
    language = F.col(temp_col)["lang_pred"]
    score = F.col(temp_col)["score"]
    is_wanted = F.lit(True) if wanted is None else language.isin(wanted)
    scored_docs = with_column_computed_once(
        docs, temp_col, _prediction_column(docs, model, penalty)
    )
    return scored_docs.filter(
        (language != UNDETERMINED) & is_wanted & (score >= min_score)
    ).drop(temp_col)


def _prediction_column(docs: DataFrame, model: LanguageModel, penalty: float) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    # Memory per block grows with the number of words times the number of languages.
    block_bytes = BLOCK_BYTES * 4 // max(4, len(model.languages))

    def predict(texts: pa.Array) -> pa.Array:
        return _predict(texts, broadcast_model.value, penalty)

    return map_blocks(predict, _PREDICTION_TYPE, "text", block_bytes=block_bytes)


def _predict(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    words = TokenizedBlock.of(texts, _NON_LETTER_BYTES)
    normalised_words = _extract_letters(words.vocabulary)
    byte_lengths = pc.binary_length(normalised_words).to_numpy().astype(np.float32)
    has_letters = byte_lengths[words.codes] > 0
    codes = words.codes[has_letters]
    doc_lengths = np.diff(lengths_to_offsets(has_letters)[words.offsets])

    predictions = [(UNDETERMINED, 0.0, [])] * len(texts)
    if model.languages and len(codes):
        scores, is_recognised = model.word_scores(normalised_words)
        scores = scores.take(codes, axis=1)
        word_likelihoods = _WordLikelihoods(
            np.exp(scores), doc_lengths[doc_lengths > 0]
        )
        monolingual_loglik = word_likelihoods.per_document(scores, np.float64)
        log_posterior = monolingual_loglik + model.log_priors[:, None]
        proportions = _select_languages(
            word_likelihoods, monolingual_loglik, log_posterior.argmax(axis=0), penalty
        )
        # Weight shares by bytes to avoid undercounting scripts with no spaces between words.
        language_bytes = word_likelihoods.per_document(
            word_likelihoods.attribute(proportions) * byte_lengths[codes], np.float64
        )
        recognised_bytes = word_likelihoods.per_document(
            (byte_lengths * is_recognised)[codes], np.float64
        )
        coverage = recognised_bytes / word_likelihoods.per_document(
            byte_lengths[codes], np.float64
        )
        results = _describe(
            model.languages,
            language_bytes / language_bytes.sum(axis=0),
            log_posterior,
            coverage,
        )
        for row, prediction in zip(np.flatnonzero(doc_lengths), results):
            predictions[row] = prediction
    return pa.array(predictions, _PREDICTION_TYPE)


@dataclass(frozen=True)
class _WordLikelihoods:
    """Likelihoods by language and word, for consecutive documents of ``lengths`` words."""

    likelihoods: np.ndarray
    lengths: np.ndarray

    def only(self, doc_mask: np.ndarray) -> _WordLikelihoods:
        word_mask = np.repeat(doc_mask, self.lengths)
        return _WordLikelihoods(
            self.likelihoods.compress(word_mask, axis=1), self.lengths[doc_mask]
        )

    def per_document(self, values: np.ndarray, dtype: type = np.float32) -> np.ndarray:
        return np.add.reduceat(
            values, lengths_to_offsets(self.lengths)[:-1], axis=-1, dtype=dtype
        )

    def attribute(self, proportions: np.ndarray) -> np.ndarray:
        """Compute the posterior probability of each language for each word (the E-step)."""
        joint = self._joint(proportions)
        joint /= joint.sum(axis=0)
        return joint

    def fit(self, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over ``language_mask``; return each document's proportions and log-likelihood."""
        proportions = language_mask / language_mask.sum(axis=0)
        for _ in range(_EM_STEPS):
            proportions = self.per_document(self.attribute(proportions)) / self.lengths
        word_loglik = np.log(self._joint(proportions).sum(axis=0))
        return proportions, self.per_document(word_loglik, np.float64)

    def _joint(self, proportions: np.ndarray) -> np.ndarray:
        joint = np.repeat(proportions.astype(np.float32), self.lengths, axis=1)
        joint *= self.likelihoods
        return joint


def _select_languages(
    word_likelihoods: _WordLikelihoods,
    monolingual_loglik: np.ndarray,
    initial_languages: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Greedily select each document's languages and return their proportions.

    Starting from ``initial_languages``, add languages in descending order of their unconstrained
    proportions while the log-likelihood gain exceeds the penalty.
    """
    doc_indices = np.arange(len(initial_languages))
    is_selected = np.zeros(monolingual_loglik.shape, bool)
    is_selected[initial_languages, doc_indices] = True
    proportions = is_selected.astype(float)
    loglik = monolingual_loglik[initial_languages, doc_indices]
    unconstrained_proportions, max_loglik = word_likelihoods.fit(
        np.ones(monolingual_loglik.shape, bool)
    )
    min_gain = penalty * np.log1p(word_likelihoods.lengths)

    is_active = np.ones(len(initial_languages), bool)
    for _ in range(len(monolingual_loglik) - 1):
        is_active &= max_loglik > loglik + min_gain
        if not is_active.any():
            break
        is_selected[
            np.where(is_selected, -1, unconstrained_proportions).argmax(axis=0),
            doc_indices,
        ] = True
        new_proportions, new_loglik = word_likelihoods.only(is_active).fit(
            is_selected[:, is_active]
        )
        is_improved = new_loglik > (loglik + min_gain)[is_active]
        is_active[doc_indices[is_active][~is_improved]] = False
        proportions[:, is_active], loglik[is_active] = (
            new_proportions[:, is_improved],
            new_loglik[is_improved],
        )
    return proportions


def _describe(
    names: list[str],
    shares: np.ndarray,
    log_posterior: np.ndarray,
    coverage: np.ndarray,
) -> Iterator[tuple]:
    doc_indices = np.arange(shares.shape[1])
    top_languages = shares.argmax(axis=0)
    top_log_prob = log_posterior[top_languages, doc_indices]
    unselected_log_prob = np.logaddexp.reduce(
        np.where(shares > 0, -np.inf, log_posterior), axis=0
    )
    scores = (
        shares[top_languages, doc_indices]
        * np.exp(top_log_prob - np.logaddexp(top_log_prob, unselected_log_prob))
        * coverage
    )
    for score, doc_shares in zip(scores.tolist(), shares.T.tolist()):
        ranked = sorted(
            (pair for pair in zip(names, doc_shares) if pair[1]),
            key=lambda pair: -pair[1],
        )
        yield ranked[0][0], score, ranked


def _count_ngrams(texts: pa.Array, bucket_bits: int) -> np.ndarray:
    totals = np.zeros(2**bucket_bits)
    for block in block_slices(texts):
        words = TokenizedBlock.of(texts[block], _NON_LETTER_BYTES)
        normalised_words = _extract_letters(words.vocabulary)
        counts = words.counts * (pc.binary_length(normalised_words).to_numpy() > 0)
        for word_ids, buckets in _hash_ngrams(normalised_words, bucket_bits):
            totals += np.bincount(buckets, counts[word_ids], len(totals))
    return totals


def _extract_letters(words: pa.Array) -> pa.Array:
    """Return each word's lowercased letters and accents, or an empty string if it has no letters."""
    return pc.utf8_lower(pc.replace_substring_regex(words, r"^\PL+|[^\pL\pM]\PL*", ""))


def _hash_ngrams(
    words: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each n-gram's word index and hash bucket, by order. Spaces mark word boundaries."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(" ", words, " ", "")
    )
    word_ids = offsets_to_run_ids(offsets)
    ngrams = np.ones(len(data) + 1, np.uint64)
    for end_offset in range(_MAX_NGRAM_ORDER):
        ngrams = ngrams[:-1] << np.uint64(8) | data[end_offset:]
        is_within_word = word_ids[: len(ngrams)] == word_ids[end_offset:]
        buckets = ngrams[is_within_word] * _HASH_MULTIPLIER >> np.uint64(
            64 - bucket_bits
        )
        yield word_ids[end_offset:][is_within_word], buckets.view(np.int64)
