"""Quality filters based on tokeniser fertility, with accepted ranges per language or script.

A public vocabulary splits normal prose in a given language into tokens of consistent length.
Markup, all-caps text, tables and broken encodings need more tokens or trigger byte fallback, while
spam repeats a few tokens. Normal values vary by language, so the ranges (bands) are estimated from
the corpus. Both functions take the output of :func:`studiolake.llm.fertility.measure_texts`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    percentile,
    struct,
    when,
)

from studiolake.llm.expressions import broadcast_if_small
from studiolake.sources.folders import checkpoint

# Entropy is normalised by the maximum for the text's length, capped at this many tokens.
ENTROPY_TOKENS = 256


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for text quality filtering.

    Attributes:
        min_words: Minimum word count.
        max_repeat_percent: Maximum percentage of words in repeated trigrams.
        min_group: Minimum number of distinct texts for a language or script to get its own bands.
        spreads: Distance from the median to a band's bound, in interquartile ranges.
        tolerance: Minimum for that distance as a fraction of the median, even at low variance.
        fallback_tolerance: Minimum distance for the byte-fallback share, as an absolute value.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_group: int = 30
    spreads: float = 2.0
    tolerance: float = 0.1
    fallback_tolerance: float = 0.05

    def fails_basics(self) -> Column:
        """Return whether a text is too short or too repetitive for the fertility checks."""
        words = col("n_words")
        repeats = col("n_repeat_words")
        return (words < self.min_words) | (
            100 * repeats > self.max_repeat_percent * words
        )


def compute_fertility_bands(
    metrics: DataFrame, rules: QualityRules = QualityRules(), language_col: str = "lang"
) -> DataFrame:
    """Compute accepted ranges per (language, script), plus per-script rows with a null language.

    Ranges use exact quartiles, to three decimals, of all texts that pass the basic rules.
    Texts with identical metrics are deduplicated so that many copies cannot skew the baseline.
    """
    columns = {
        "chars": col("chars_per_token"),
        "fallback": col("fallback_share"),
        "entropy": _relative_entropy(),
    }
    valid_texts = metrics.filter(~rules.fails_basics()).select(
        col(language_col).alias("language"),
        "script",
        *[c.alias(n) for n, c in columns.items()],
    )
    language_keys = array_distinct(array("language", lit(None)))
    quartiles = [
        percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name) for name in columns
    ]
    group_stats = (
        valid_texts.distinct()
        .withColumn("language", explode(language_keys))
        .groupBy("language", "script")
        .agg(count("*").alias("texts"), *quartiles)
        .filter(col("texts") >= rules.min_group)
    )

    def compute_bound(
        name: str, multiplier: int, min_margin: float | None = None
    ) -> Column:
        q1, median, q3 = (col(name)[i] for i in range(3))
        min_margin = rules.tolerance * median if min_margin is None else lit(min_margin)
        return median + multiplier * greatest(rules.spreads * (q3 - q1), min_margin)

    band = struct(
        compute_bound("chars", -1).alias("min_chars_per_token"),
        compute_bound("chars", +2).alias("max_chars_per_token"),
        compute_bound("fallback", +1, rules.fallback_tolerance).alias(
            "max_fallback_share"
        ),
        compute_bound("entropy", -1).alias("min_relative_entropy"),
    )
    return checkpoint(
        group_stats.select("language", "script", "texts", band.alias("band"))
    )


def apply_quality_rules(
    metrics: DataFrame,
    bands: DataFrame,
    rules: QualityRules = QualityRules(),
    language_col: str = "lang",
) -> DataFrame:
    """Add or replace the ``base_failed``, ``reason`` and ``kept`` columns.

    ``reason`` is the first failed rule, or null if the text is kept. Band bounds are inclusive.
    Null and empty texts are ``too_short``. If a text's language is null or has no bands, its
    script's bands are used; if those are also missing, only the basic rules apply.
    All rows are preserved, including duplicates.
    """
    bands = broadcast_if_small(bands.select("language", "script", "band"))
    texts = metrics.drop("base_failed", "reason", "kept").alias("own")
    same_language = col(f"own.`{language_col}`") == col("narrow.language")
    is_script_band = col("wide.language").isNull()
    script = col("own.script")
    with_bands = texts.join(
        bands.alias("narrow"), same_language & (script == col("narrow.script")), "left"
    ).join(bands.alias("wide"), is_script_band & (script == col("wide.script")), "left")

    band = coalesce("narrow.band", "wide.band")
    reason = (
        when(col("n_words") < rules.min_words, "too_short")
        .when(rules.fails_basics(), "repetitive")
        .when(col("fallback_share") > band["max_fallback_share"], "byte_fallback")
        .when(col("chars_per_token") < band["min_chars_per_token"], "short_tokens")
        .when(_relative_entropy() < band["min_relative_entropy"], "low_entropy")
        .when(col("chars_per_token") > band["max_chars_per_token"], "long_tokens")
    )
    return with_bands.select(
        "own.*",
        rules.fails_basics().alias("base_failed"),
        reason.alias("reason"),
        reason.isNull().alias("kept"),
    )


def _relative_entropy() -> Column:
    token_count = least(greatest("n_tokens", lit(2)), lit(ENTROPY_TOKENS))
    return col("token_entropy") / log2(token_count)
