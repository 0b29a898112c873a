"""Text metrics: fertility under public tokenizers, and repetition within each text."""

import base64
import os
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, inline, make_valid_utf8

from studiolake.llm.words import Sequences, slices_by_size

DEFAULT_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
SCRIPTS = (
    "Latin",
    "Cyrillic",
    "Greek",
    "Arabic",
    "Hebrew",
    "Devanagari",
    "Thai",
    "Hangul",
    "Han",
)
OTHER_SCRIPT = "Other"
MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "script": "string",
    "n_tokens": "double",
    "chars_per_token": "double",
    "fallback_share": "double",
    "token_entropy": "double",
}

_BLOCK_BYTES = 2**21
_REMEMBERED_WORDS = 1_000_000
# Longer words are tokenized in chunks because BPE merging takes superlinear time.
_CHUNK_CHARS = 256
# Pre-tokenization pattern for the byte-level BPE rank files.
_RANK_FILE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class Vocabulary(NamedTuple):
    """A word encoder and a mask of byte-fallback token IDs (raw bytes, not whole characters)."""

    encode: Callable[[str], list[int]]
    is_fallback: np.ndarray


def measure_texts(
    documents: DataFrame,
    vocab_paths: Sequence[str | Path] | None = None,
    text: str = "text",
) -> DataFrame:
    """Add metrics computed over each row's full text, replacing columns with the same names.

    ``vocab_paths`` are SentencePiece ``.model`` or ``.tiktoken`` rank files on the driver, and
    default to two files in ``TOKENIZER_DIR``. Words are split on ASCII whitespace and tokenized
    independently, so whitespace does not affect the token metrics.

    - ``n_words`` and ``word_chars``: number of words and their total length in code points.
    - ``n_symbols``: number of characters from ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by word trigrams that occur more than once.
    - ``script``: the dominant script, weighted by word length.
    - ``n_tokens``, ``chars_per_token``, ``fallback_share`` (fraction of byte-fallback tokens) and
      ``token_entropy`` (in bits): averaged over the vocabularies.

    Null or blank texts get zero for every numeric metric. All rows are kept, including duplicates.
    """
    if vocab_paths is None:
        vocab_paths = [
            Path(os.environ["TOKENIZER_DIR"], name) for name in DEFAULT_VOCABULARIES
        ]
    vocab_files = [(Path(path).suffix, Path(path).read_bytes()) for path in vocab_paths]
    broadcast_files = documents.sparkSession.sparkContext.broadcast(vocab_files)

    @arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in MEASURES.items()))
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = _WordStatsCache(
            [load_vocabulary(*file) for file in broadcast_files.value]
        )
        for texts in batches:
            blocks = [
                _compute_text_metrics(texts[rows], cache)
                for rows in slices_by_size(texts, _BLOCK_BYTES)
            ]
            yield pa.concat_arrays(blocks)

    metrics = compute_metrics(make_valid_utf8(text))
    return documents.drop(*MEASURES).select("*", inline(array(metrics)))


def load_vocabulary(suffix: str, content: bytes) -> Vocabulary:
    """Load a vocabulary from the contents of a ``.model`` or ``.tiktoken`` file."""
    if suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        flags = [
            processor.is_byte(i) or processor.is_unknown(i)
            for i in range(len(processor))
        ]
        return Vocabulary(processor.encode, np.array(flags))
    if suffix == ".tiktoken":
        lines = map(bytes.split, content.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_RANK_FILE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        is_fallback = np.zeros(max(ranks.values()) + 1, bool)
        is_fallback[list(ranks.values())] = [
            t.decode(errors="ignore").encode() != t for t in ranks
        ]
        return Vocabulary(
            lambda word: encoding.encode_ordinary(f" {word}"), is_fallback
        )
    raise ValueError(f"unknown kind of vocabulary file: {suffix}")


class _WordStatsCache:
    """Bounded per-task cache of word statistics and token IDs."""

    def __init__(self, vocabularies: list[Vocabulary]):
        self.vocabularies = vocabularies
        self._known = self._describe(pa.array([], pa.string()))

    def entries(self, words: pa.Array) -> pa.RecordBatch:
        """Return one row of statistics for each of the distinct ``words``, in input order."""
        if (
            len(self._known) > _REMEMBERED_WORDS
            or self._known.nbytes > 128 * _REMEMBERED_WORDS
        ):
            self._known = self._describe(words[:0])
        cached = self._known.filter(pc.is_in(self._known["word"], words))
        computed = self._describe(
            words.filter(pc.invert(pc.is_in(words, cached["word"])))
        )
        self._known = pa.concat_batches([self._known, computed])
        entries = pa.concat_batches([cached, computed])
        return entries.take(pc.index_in(words, entries["word"]))

    def _describe(self, words: pa.Array) -> pa.RecordBatch:
        script_ids = np.full(len(words), len(SCRIPTS))
        for i, name in enumerate(SCRIPTS):
            unmatched = np.flatnonzero(script_ids == len(SCRIPTS))
            matches = pc.match_substring_regex(words.take(unmatched), rf"\p{{{name}}}")
            script_ids[unmatched[matches.to_numpy(zero_copy_only=False)]] = i
        columns = {
            "word": words,
            "chars": pc.utf8_length(words),
            "symbols": pc.count_substring_regex(words, "[#*$%&|<>]"),
            "script": script_ids,
        }
        strings = words.to_numpy(zero_copy_only=False)
        for i, (encode, _) in enumerate(self.vocabularies):
            tokens = [
                encode(w) if len(w) <= _CHUNK_CHARS else _encode_in_chunks(w, encode)
                for w in strings
            ]
            columns[f"tokens{i}"] = pa.array(tokens, pa.list_(pa.int32()))
        return pa.record_batch(columns)


def _encode_in_chunks(word: str, encode: Callable[[str], list[int]]) -> list[int]:
    starts = range(0, len(word), _CHUNK_CHARS)
    return [
        token
        for start in starts
        for token in encode(word[start : start + _CHUNK_CHARS])
    ]


def _compute_text_metrics(texts: pa.Array, cache: _WordStatsCache) -> pa.StructArray:
    texts, num_texts = texts.cast(pa.string()).fill_null(""), len(texts)
    words, unique_words = _dictionary_encode(pc.ascii_split_whitespace(texts))
    word_stats = cache.entries(unique_words)
    text_idx = words.owners
    chars, symbols, script_ids = (
        word_stats[name].to_numpy()[words.values]
        for name in ("chars", "symbols", "script")
    )
    scripts = pa.array([*SCRIPTS, OTHER_SCRIPT])
    script_chars = np.bincount(
        text_idx * len(scripts) + script_ids, chars, num_texts * len(scripts)
    )
    script_chars = script_chars.reshape(num_texts, len(scripts))
    word_chars = script_chars.sum(axis=1).astype(np.int64)
    fertility = [
        _compute_fertility(
            word_stats[f"tokens{i}"].take(words.values),
            text_idx,
            word_chars,
            is_fallback,
        )
        for i, (_, is_fallback) in enumerate(cache.vocabularies)
    ]
    columns = [
        words.lengths,
        word_chars,
        np.bincount(text_idx, symbols, num_texts).astype(np.int64),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
        scripts.take(
            np.where(word_chars > 0, script_chars.argmax(axis=1), len(SCRIPTS))
        ),
        *np.mean(fertility, axis=0),
    ]
    return pa.record_batch(columns, list(MEASURES)).to_struct_array()


def _dictionary_encode(segments: pa.ListArray) -> tuple[Sequences, pa.Array]:
    """Dictionary-encode non-blank segments, returning each text's codes and the dictionary."""
    flat = segments.flatten()
    non_blank = pc.and_(pc.not_equal(flat, ""), pc.invert(pc.ascii_is_space(flat)))
    text_idx = pc.list_parent_indices(segments).filter(non_blank).to_numpy()
    encoded = flat.filter(non_blank).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    return (
        Sequences(codes, np.bincount(text_idx, minlength=len(segments))),
        encoded.dictionary,
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines, _ = _dictionary_encode(pc.split_pattern(texts, "\n"))
    is_duplicate = pd.Series(lines.owners << 32 | lines.values).duplicated().to_numpy()
    return np.bincount(lines.owners[is_duplicate], minlength=len(texts))


def _count_repeated_words(words: Sequences) -> np.ndarray:
    text_idx = words.owners
    starts = np.flatnonzero(text_idx[:-2] == text_idx[2:])
    # Group the trigrams one word at a time, dropping those whose prefix is already unique.
    groups = text_idx[starts]
    for offset in range(3):
        groups = pd.factorize(groups << 32 | words.values[starts + offset])[0]
        is_repeated = np.bincount(groups)[groups] > 1
        starts = starts[is_repeated]
        groups = groups[is_repeated]
    is_covered = np.zeros(len(text_idx), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return np.bincount(text_idx[is_covered], minlength=len(words.lengths))


def _compute_fertility(
    word_tokens: pa.ListArray,
    word_text_idx: np.ndarray,
    chars: np.ndarray,
    is_fallback: np.ndarray,
) -> list[np.ndarray]:
    """Return per-text token count, chars per token, fallback rate and entropy for a vocabulary."""
    token_text_idx = np.repeat(word_text_idx, word_tokens.value_lengths().to_numpy())
    pairs, counts = np.unique(
        token_text_idx << 32 | word_tokens.flatten().to_numpy(), return_counts=True
    )
    text_idx = pairs >> 32
    token_ids = pairs & 0xFFFFFFFF
    totals = np.bincount(text_idx, counts, len(chars))
    probs = counts / totals[text_idx]
    return [
        totals,
        chars / np.maximum(totals, 1),
        np.bincount(text_idx, probs * is_fallback[token_ids], len(chars)),
        np.bincount(text_idx, -probs * np.log2(probs), len(chars)),
    ]
