"""Language identification using error-correcting output codes (ECOC).

Each language is assigned a codeword of +1/-1 bits. Each bit splits the languages into two classes
and is predicted by a binary naive Bayes classifier on hashed byte n-grams. The predicted language
is the one whose codeword minimises the loss against the predicted margins, with each bit weighted
by its accuracy for that language: the loss-weighted decoding of Escalera, Pujol and Radeva (2010).

Training counts the n-grams of all labelled texts. Model size depends only on the number of
languages, and inference requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    col,
    inline,
    lit,
    make_valid_utf8,
    when,
)

from studiolake.llm.words import SPACE, framed_bytes, slices_by_size

UNDETERMINED = "und"
FEATURE_BITS = 16
FEATURES = 2**FEATURE_BITS
PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)

# Maps each n-gram length in bytes to its odd hash multiplier.
_NGRAM_HASHES = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_LETTERS = bytes(
    b if b > 127 or bytes([b]).isalpha() else SPACE for b in range(256)
).lower()
_PADDING = 0xFF
_BLOCK_BYTES = 2**18
# Interpolation weight of the all-language background in each language's n-gram distribution.
_SMOOTHING = 0.02
# Pseudo-count added to each text's byte length, shrinking its margins towards zero.
_PRIOR_BYTES = 8
_MAX_MARGIN = 2.0
_SCORE_SHARPNESS = 4


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained language identification model.

    Attributes:
        languages: Sorted language labels.
        codewords: Code matrix of shape (languages, bits), with values +1 or -1.
        weights: Shape (bits, features). A bit's margin is the mean weight per byte of a text.
        reliability: Decoding weights of shape (languages, bits); each row sums to 1.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return margins of shape (texts, bits), typically near +1 or -1 depending on the class."""
        margins = np.zeros((len(texts), len(self.weights)))
        for rows in slices_by_size(texts, _BLOCK_BYTES):
            features, offsets = _ngram_features(texts[rows])
            for bit, weights in enumerate(self.weights):
                byte_scores = weights.take(features).sum(axis=0)
                totals = np.add.reduceat(byte_scores, offsets[:-1], dtype=np.float64)
                margins[rows, bit] = totals / (np.diff(offsets) + _PRIOR_BYTES)
        return margins.clip(-_MAX_MARGIN, _MAX_MARGIN)

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss per codeword, with shape (texts, languages)."""
        positive_weights, negative_weights = (
            self.reliability * (self.codewords == sign) for sign in (1, -1)
        )
        return np.einsum("tb,lb->tl", np.exp(-margins), positive_weights) + np.einsum(
            "tb,lb->tl", np.exp(margins), negative_weights
        )


def train_language_code(
    documents: DataFrame,
    text: str = "text",
    label: str = "lang",
    max_languages: int = 256,
) -> LanguageIdModel:
    """Train on all labelled rows whose text contains a letter, including duplicates.

    Raises:
        ValueError: If there are more than ``max_languages`` distinct labels. The limit bounds the
            model size, since training needs one count per language and feature.
    """
    labelled_df = documents.select(
        col(label).cast("string").alias("lang"), make_valid_utf8(text).alias("text")
    )
    labelled_df = labelled_df.filter(col("lang").isNotNull() & _has_letter(col("text")))
    label_rows = labelled_df.select("lang").distinct().take(max_languages + 1)
    if len(label_rows) > max_languages:
        raise ValueError(f"{label} has more than {max_languages} values")
    languages = tuple(sorted(row.lang for row in label_rows))
    codewords = design_codewords(len(languages))
    if len(languages) < 2:
        return LanguageIdModel(
            languages, codewords, np.zeros((1, FEATURES)), np.ones(codewords.shape)
        )

    language_index = (array_position(lit(list(languages)), col("lang")) - 1).cast("int")
    examples_df = labelled_df.select(language_index.alias("language"), "text")
    counts = _sum_by_language(examples_df, len(languages), FEATURES, _count_features)
    model = LanguageIdModel(
        languages,
        codewords,
        _fit_bit_classifiers(counts, codewords),
        np.ones(codewords.shape),
    )

    def count_correct_bits(language: int, texts: pa.Array) -> np.ndarray:
        return (model.margins(texts) * codewords[language] > 0).sum(axis=0)

    correct_counts = (
        _sum_by_language(examples_df, *codewords.shape, count_correct_bits) + 1
    )
    return replace(
        model, reliability=correct_counts / correct_counts.sum(axis=1, keepdims=True)
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageIdModel,
    text: str = "text",
    min_lead: float = 0.1,
) -> DataFrame:
    """Add prediction columns based on each row's full text, replacing any with the same names.

    - ``lang_pred``: the language with the lowest loss; ties are broken by name.
    - ``score``: confidence from 0 to 1, increasing with the relative loss of the other languages.
    - ``runner_up``: the language with the second-lowest loss, if any.
    - ``ambiguous``: whether the relative gap between those two losses is below ``min_lead``.

    Null texts and texts without letters are labelled ``und``, scored 0 and marked ambiguous, as are
    all texts if the model was trained without labels. All rows are preserved, including duplicates.
    """
    prediction = _predict_language(col(text), model, min_lead)
    base_df = documents.drop("lang_pred", "score", "runner_up", "ambiguous")
    return base_df.select("*", inline(array(prediction)))


def drop_unidentified(
    documents: DataFrame,
    model: LanguageIdModel,
    text: str = "text",
    min_lead: float = 0.1,
) -> DataFrame:
    """Drop rows that :func:`identify_languages` marks ambiguous, leaving the rest unchanged."""
    return documents.filter(~_predict_language(col(text), model, min_lead)["ambiguous"])


def design_codewords(num_languages: int) -> np.ndarray:
    """Build well-separated codewords: an exhaustive code for up to six languages, else random."""
    if num_languages < 2:
        return np.ones((num_languages, 1), np.int64)
    if num_languages <= 6:
        splits = np.arange(1, 2 ** (num_languages - 1))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    balanced_code = np.resize([1, -1], num_languages)[:, None].repeat(
        math.ceil(10 * math.log2(num_languages)), axis=1
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams starting at each byte (one row per length) and the text offsets.

    Texts are lower-cased, and runs of ASCII digits, punctuation and whitespace become one space.
    """
    raw, offsets = framed_bytes(
        pc.utf8_lower(texts), b" ", b" " + bytes([_PADDING] * 3)
    )
    letters = np.frombuffer(raw.translate(_LETTERS), np.uint8)
    keep_mask = np.concatenate(
        [[True], (letters[1:] != SPACE) | (letters[:-1] != SPACE)]
    )
    starts_ngram = keep_mask & (letters != _PADDING)
    letters = letters[keep_mask]
    sliding_windows = np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,))
    windows = sliding_windows[letters[:-3] != _PADDING]
    features = np.empty((len(_NGRAM_HASHES), len(windows)), np.intp)
    for row, (length, multiplier) in enumerate(_NGRAM_HASHES.items()):
        ngrams = windows & np.uint32(256**length - 1)
        features[row] = (ngrams * np.uint32(multiplier)) >> np.uint32(32 - FEATURE_BITS)
    lengths = np.add.reduceat(starts_ngram, offsets[:-1], dtype=np.int32)
    return features, np.concatenate([[0], np.cumsum(lengths)])


def _count_features(_language: int, texts: pa.Array) -> np.ndarray:
    return sum(
        np.bincount(_ngram_features(texts[rows])[0].ravel(), minlength=FEATURES)
        for rows in slices_by_size(texts, _BLOCK_BYTES)
    )


def _sum_by_language(
    examples_df: DataFrame, num_languages: int, width: int, count_fn
) -> np.ndarray:
    """Sum ``count_fn(language, texts)``, a vector of ``width`` counts, for each language."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                counts = count_fn(language, texts)
                cells = np.flatnonzero(counts)
                yield pa.record_batch(
                    {"cell": language * width + cells, "n": counts[cells]}
                )

    partial_df = examples_df.mapInArrow(compute_partial_counts, "cell long, n long")
    totals = partial_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(num_languages * width)
    matrix[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return matrix.reshape(num_languages, width)


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Compute per-feature log odds between each bit's two classes, weighting languages equally.

    The log odds are shifted and scaled so that the classes have mean margins of +1 and -1.
    """
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING * (
        frequencies.mean(axis=0) + 1 / FEATURES
    ) / 2
    weights = []
    for is_positive in (codewords > 0).T:
        log_odds = np.log(
            smoothed[is_positive].mean(axis=0) / smoothed[~is_positive].mean(axis=0)
        )
        expected = frequencies @ log_odds
        pos_mean = expected[is_positive].mean()
        neg_mean = expected[~is_positive].mean()
        weights.append(
            (2 * log_odds - pos_mean - neg_mean)
            / max(pos_mean - neg_mean, 1e-9)
            / len(_NGRAM_HASHES)
        )
    return np.array(weights, np.float32)


def _predict_language(text: Column, model: LanguageIdModel, min_lead: float) -> Column:
    labels = pa.array([*model.languages, None, None], pa.string())

    @arrow_udf(PREDICTION_SCHEMA)
    def decode(texts: pa.Array) -> pa.Array:
        # Pad with two effectively infinite losses to handle models with fewer than two languages.
        losses = np.pad(
            model.losses(model.margins(texts)), [(0, 0), (0, 2)], constant_values=1e30
        )
        ranking = np.argsort(losses, axis=1, kind="stable")
        losses = np.take_along_axis(losses, ranking, axis=1)
        score = 1 / ((losses[:, :1] / losses) ** _SCORE_SHARPNESS).sum(axis=1)
        is_near_tie = losses[:, 1] < losses[:, 0] * (1 + min_lead)
        has_prediction = texts.is_valid().to_numpy(zero_copy_only=False) & bool(
            model.languages
        )
        fields = {
            "lang_pred": pc.if_else(
                has_prediction, labels.take(ranking[:, 0]), UNDETERMINED
            ),
            "score": score * has_prediction,
            "runner_up": pc.if_else(has_prediction, labels.take(ranking[:, 1]), None),
            "ambiguous": is_near_tie | ~has_prediction,
        }
        return pa.record_batch(fields).to_struct_array()

    return decode(when(_has_letter(text), make_valid_utf8(text)))
