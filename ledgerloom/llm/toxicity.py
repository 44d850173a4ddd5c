"""Toxicity scoring with a string-kernel support vector machine and a Nystroem approximation.

The model is trained on labelled sentences as a multiple-instance SVM (Andrews et al., 2002): each
sentence is represented by its highest-scoring word, and training alternates between selecting those
words and fitting the SVM. All sentences in a clean document are labelled clean. A toxic document's
label is assigned to its highest-scoring sentence and to any others already predicted to be toxic.

A text is scored by its most toxic passage, so a long text never dilutes an insult.
"""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import (
    batch_udf,
    prepare_for_python_udf,
    select_texts,
    sanitize_text,
)
from ledgerloom.llm.joins import checkpoint_and_broadcast_if_small
from ledgerloom.llm.learning import clean_binary_labels, sample_per_class, sigmoid
from ledgerloom.llm.string_kernel import SubsequenceKernel
from ledgerloom.llm.vocabulary import VOCABULARY_BYTES, Occurrences
from ledgerloom.llm.words import concat_ranges

# Longer words are split into sliding windows of this length with 50% overlap.
MAX_WORD_LENGTH = 24
# Positive margins are summed over a window of this many words.
PASSAGE_WORDS = 200

_SENTENCE_END_PATTERN = r"(?<=[.!?])\s+|\n"
_WORD_PATTERN = re.compile(r"\w+")
# Gives a score of about 0.98 at the SVM's toxic margin and 0.02 at its clean margin.
_SCORE_SLOPE = 4.0
# Assumed likelihood ratio of an insult appearing in toxic text versus clean text.
_INSULT_ODDS = 100
_CANDIDATE_THRESHOLDS = np.arange(50) / 10


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM where a word's margin is the weighted sum of its landmark kernels plus the bias.

    A text is classified as toxic when its `compute_severity` value is at least ``threshold``.
    """

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    decay: float
    threshold: float = 0.0

    def score(self, text_col: str = "text") -> Column:
        """Score each text from 0 to 1; 0.5 or more is toxic. Null or wordless texts score 0."""

        def make_scorer():
            kernel = SubsequenceKernel(self.decay)
            weight_table = kernel.combine(self.landmarks, self.weights)

            def score_batch(texts: pa.Array) -> pa.Array:
                occurrences = extract_words(texts)
                margins = (
                    kernel.evaluate(occurrences.words.to_pylist(), weight_table)
                    + self.bias
                )
                return pa.array(
                    sigmoid(
                        _SCORE_SLOPE
                        * (compute_severity(occurrences, margins) - self.threshold)
                    )
                )

            return score_batch

        return batch_udf(make_scorer, "double", VOCABULARY_BYTES)(
            sanitize_text(text_col)
        )


def compute_severity(texts: Occurrences, margins: np.ndarray) -> np.ndarray:
    """Return each text's max passage sum of positive margins, falling back to its max margin."""
    severities = texts.reduce(np.maximum, margins, -np.inf)
    hits = np.flatnonzero((margins > 0)[texts.indexes])
    text_ends = texts.sizes.cumsum()
    text_indices = np.searchsorted(text_ends, hits, side="right")
    passage_ends = np.searchsorted(
        hits, np.minimum(hits + PASSAGE_WORDS, text_ends[text_indices])
    )
    bounds = np.column_stack([np.arange(len(hits)), passage_ends]).ravel()
    passage_sums = np.add.reduceat(np.r_[margins[texts.indexes[hits]], 0], bounds)[::2]
    np.maximum.at(severities, text_indices, passage_sums)
    return severities


def extract_words(texts: pa.Array) -> Occurrences:
    """Extract lowercase words, including those obfuscated as "w.o.r.d" or "w o r d"."""
    tokens = _join_spaced_letters(Occurrences.of(pc.ascii_split_whitespace(texts)))
    normalized = pc.ascii_trim(pc.utf8_lower(tokens.words), string.punctuation)
    is_word = pc.and_(
        pc.utf8_is_alnum(normalized),
        pc.less_equal(pc.utf8_length(normalized), MAX_WORD_LENGTH),
    )
    nonword_indices = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
    singletons = pa.ListArray.from_arrays(
        np.arange(len(normalized) + 1, dtype=np.int32), normalized
    )
    variants = pa.array(
        map(_get_token_variants, normalized.take(nonword_indices).to_pylist()),
        singletons.type,
    )
    take_indices = np.arange(len(normalized))
    take_indices[nonword_indices] = len(normalized) + np.arange(len(nonword_indices))
    return tokens.expand(
        Occurrences.of(pa.concat_arrays([singletons, variants]).take(take_indices))
    )


def _join_spaced_letters(tokens: Occurrences) -> Occurrences:
    """Replace the first token in each run of three or more single letters with the joined run."""
    trimmed = pc.ascii_trim(tokens.words, string.punctuation)
    is_single_char = (pc.utf8_length(trimmed).to_numpy() == 1)[tokens.indexes]
    continues_run = np.r_[False, is_single_char[1:] & is_single_char[:-1], False]
    continues_run[tokens.sizes.cumsum()] = False
    starts, ends = np.flatnonzero(np.diff(continues_run)).reshape(-1, 2).T
    starts, lengths = (
        starts[ends - starts >= 2],
        (ends - starts + 1)[ends - starts >= 2],
    )
    joined = Occurrences(
        trimmed, tokens.indexes[concat_ranges(starts, lengths)], lengths
    ).join(trimmed)
    indices = tokens.indexes.copy()
    indices[starts] = len(trimmed) + np.arange(len(starts))
    return Occurrences(pa.concat_arrays([tokens.words, joined]), indices, tokens.sizes)


def _get_token_variants(token: str) -> list[str]:
    """Return a token's word parts and their concatenation, splitting long ones into windows."""
    parts = _WORD_PATTERN.findall(token)
    stride = MAX_WORD_LENGTH // 2
    return [
        word[start : start + MAX_WORD_LENGTH]
        for word in dict.fromkeys([*parts, "".join(parts)] if parts else [])
        for start in range(0, max(1, len(word) - stride), stride)
    ]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, in one pass and without a shuffle.

    Texts are never truncated, and null or empty texts score 0. Null and duplicate ids pass
    through, and empty input produces an empty result.
    """
    return select_texts(documents).select("doc_id", model.score().alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return prepare_for_python_udf(documents).filter(model.score() < threshold)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 2000,
    max_characters: int = 20_000,
    landmarks: int = 512,
    decay: float = 0.7,
    cost: float = 8.0,
    num_iterations: int = 4,
) -> ToxicityModel:
    """Train a model on texts and their ``label`` (1 for toxic). A text may be a single sentence.

    To bound the training set, at most ``max_documents`` per class are sampled by a hash of
    ``doc_id``, and those longer than ``max_characters`` are then dropped. Text is the only feature.
    Null and conflicting labels are ignored, and duplicate rows count once. If either class has no
    examples, the model classifies everything as clean.
    """
    sentences = _sample_labelled_sentences(
        documents, labels, max_documents, max_characters
    )
    return _fit(
        _TrainingSentences(sentences.toArrow()), landmarks, decay, cost, num_iterations
    )


def _sample_labelled_sentences(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_characters: int
) -> DataFrame:
    matched_labels = clean_binary_labels(labels).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample = (
        documents.select("doc_id", sanitize_text())
        .join(
            checkpoint_and_broadcast_if_small(
                sample_per_class(matched_labels, ["label"], max_documents)
            ),
            "doc_id",
        )
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .filter(F.length("text") <= max_characters)
    )
    sentences = F.posexplode(F.split("text", _SENTENCE_END_PATTERN)).alias(
        "position", "text"
    )
    return sample.select("doc_id", "label", sentences)


class _TrainingSentences:
    """Training sentences with at least one word, encoded as indices into a sorted vocabulary."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("doc_id", "ascending"), ("position", "ascending")])
        words, indices, sizes = extract_words(table["text"].combine_chunks())
        order = pc.sort_indices(words).to_numpy()
        self.vocabulary = np.array(words.take(order).to_pylist(), object)
        self._words = np.argsort(order)[indices]
        self._sizes = sizes[sizes > 0]
        self._starts = self._sizes.cumsum() - self._sizes
        table = table.filter(sizes > 0)
        self._document = np.unique(table["doc_id"].to_numpy(), return_inverse=True)[1]
        self._toxic = table["label"].to_numpy() == 1

    def sightings(self, toxic: bool) -> np.ndarray:
        """Return each word's document frequency within one class.

        Counts are capped at the number of distinct preceding words to discount duplicated text.
        """
        class_mask = np.repeat(self._toxic == toxic, self._sizes)

        def count_distinct(context_ids: np.ndarray) -> np.ndarray:
            pairs = np.sort((self._words << 32 | context_ids)[class_mask])
            word_ids = pairs[np.diff(pairs, prepend=-1) > 0] >> 32
            return np.bincount(word_ids, minlength=len(self.vocabulary))

        predecessors = np.roll(self._words, 1)
        predecessors[self._starts] = self._words[self._starts + self._sizes - 1]
        doc_indices = np.repeat(self._document, self._sizes)
        return np.minimum(count_distinct(doc_indices), count_distinct(predecessors))

    def representatives(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top word ids of toxic sentences and clean ones (hardest negatives first)."""
        by_margin = np.argsort(margins, kind="stable")
        top_ranks = np.maximum.reduceat(
            np.argsort(by_margin)[self._words], self._starts
        )
        doc_top_ranks = np.zeros(self._document.max() + 1, top_ranks.dtype)
        np.maximum.at(doc_top_ranks, self._document, top_ranks)
        is_labelled = (top_ranks == doc_top_ranks[self._document]) | (
            margins[by_margin[top_ranks]] > 0
        )
        toxic_ranks = np.unique(top_ranks[self._toxic & is_labelled])
        clean_ranks = np.unique(top_ranks[~self._toxic])
        return by_margin[toxic_ranks], by_margin[clean_ranks[::-1]]

    def threshold(self, margins: np.ndarray) -> float:
        """Return the lowest non-negative severity threshold that minimizes misclassified documents.

        The result is 0 unless clean documents also contain occasional insults.
        """
        sizes = np.bincount(self._document, self._sizes).astype(np.int64)
        severities = compute_severity(
            Occurrences(self.vocabulary, self._words, sizes), margins
        )
        is_toxic = np.bincount(self._document, self._toxic) > 0
        errors = ((severities >= _CANDIDATE_THRESHOLDS[:, None]) != is_toxic).sum(
            axis=1
        )
        return float(_CANDIDATE_THRESHOLDS[errors.argmin()])


def _fit(
    sentences: _TrainingSentences,
    landmarks: int,
    decay: float,
    cost: float,
    num_iterations: int,
) -> ToxicityModel:
    kernel = SubsequenceKernel(decay)
    vocabulary = sentences.vocabulary
    toxic_counts = sentences.sightings(True)
    clean_counts = sentences.sightings(False)
    if not (toxic_counts.any() and clean_counts.any()):
        return ToxicityModel([], np.zeros(0), -1.0, decay)
    log_ratios = _compute_log_likelihood_ratios(toxic_counts, clean_counts)

    # No SVM has been fitted yet, so initialize the margins from the log-likelihood ratios.
    margins = log_ratios - 1
    clean_ids = np.flatnonzero(clean_counts)
    clean_ids = clean_ids[
        np.argsort(-clean_counts[clean_ids], kind="stable")[:landmarks]
    ]
    for _ in range(num_iterations):
        toxic_ids, hard_negatives = sentences.representatives(
            np.where(log_ratios > 1, log_ratios, margins)
        )
        toxic_ids = toxic_ids[
            np.argsort(-log_ratios[toxic_ids], kind="stable")[: 2 * landmarks]
        ]
        clean_ids = np.union1d(clean_ids, hard_negatives[:landmarks])
        clean_ids = clean_ids[np.argsort(-margins[clean_ids], kind="stable")]
        landmark_words = list(
            vocabulary[np.r_[toxic_ids[: landmarks // 2], clean_ids][:landmarks]]
        )

        # Lower the misclassification cost of words that may appear in toxic documents by chance.
        costs = (
            cost
            * np.r_[
                log_ratios[toxic_ids].clip(0.05, 2) ** 2,
                clean_counts[clean_ids].clip(max=4) / 4,
            ]
        )
        labels = np.r_[np.ones(len(toxic_ids)), -np.ones(len(clean_ids))]
        whitening = _compute_nystroem_whitening(
            kernel.gram(landmark_words, landmark_words)
        )
        features = (
            kernel.gram(vocabulary[np.r_[toxic_ids, clean_ids]], landmark_words)
            @ whitening
        )
        coefficients, bias = _fit_svm(features, labels, costs)
        weights = whitening @ coefficients
        margins = (
            kernel.evaluate(vocabulary, kernel.combine(landmark_words, weights)) + bias
        )
    return ToxicityModel(
        landmark_words, weights, bias, decay, sentences.threshold(margins)
    )


def _compute_log_likelihood_ratios(
    toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return each word's log-likelihood ratio of being an insult versus independent of the labels.

    Ratios are scaled so that about one word in the vocabulary exceeds 1 by chance alone.
    """
    base_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    insult_rate = _INSULT_ODDS * base_rate / (_INSULT_ODDS * base_rate + 1 - base_rate)
    log_ratios = toxic_counts * np.log(insult_rate / base_rate) + clean_counts * np.log(
        (1 - insult_rate) / (1 - base_rate)
    )
    return log_ratios / np.log(1 + len(toxic_counts))


def _compute_nystroem_whitening(gram: np.ndarray) -> np.ndarray:
    """Return the map from landmark kernels to features whose dot products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    above_tolerance = eigenvalues > 1e-4
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def _fit_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit coefficients and bias with squared hinge loss using Newton's method (Chapelle, 2007)."""
    design = np.column_stack([features, np.ones(len(labels))])
    penalty = np.diag(np.r_[np.ones(features.shape[1]), 1e-3])
    support = np.ones(len(labels), bool)
    for _ in range(20):
        weighted = design[support].T * costs[support]
        coefficients = np.linalg.solve(
            weighted @ design[support] + penalty, weighted @ labels[support]
        )
        previous_support = support
        support = labels * (design @ coefficients) < 1
        if np.array_equal(previous_support, support):
            break
    return coefficients[:-1], float(coefficients[-1])
