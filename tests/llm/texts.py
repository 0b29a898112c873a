"""Data and helpers for the corpus tests. All texts, including any PII, are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}
SYLLABLES = {
    "aa": "th an er ing ou the re on",
    "bb": "sch ei ung ü der ach ver ß",
    "cc": "ción os ña que do ll ar í",
    "dd": "пре ост ни ва ко ть ст ы",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "Word WORD wörd WÖRD",
    "no break here \x00 \x1c \x85",
    "﻿\U0001f600 emoji \U0001f600",
    "12345 !!! 678",
    "a b c a b c a b c\na b c\n\n \na b c\r\na b c",
    "x" * 70 + " " + "x" * 69 + "y " + "X" * 70,
]


def words_of(text: str | None, lower: bool = True) -> list[str]:
    """Split text on ASCII whitespace, lowercasing A-Z by default."""
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate text whose words each consist of one to four random syllables."""
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced by new ones."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)
