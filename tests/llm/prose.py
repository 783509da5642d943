"""Helpers for generating small test corpora in synthetic languages."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import small_frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "north": "sk ald rim thor und gar vik en hel st".split(),
    "south": "la mi no se ri ta vo lu ção é".split(),
    "east": "ко на ми ра сто ве ду ши ло ты".split(),
    "west": "qw zy xe pf oo ju bh wy cq dz".split(),
}


def words(count: int, seed: int, lang: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(count: int, seed: int, lang: str = "north") -> str:
    """Generate a text of ``count`` words, with 10 words per sentence and 40 per line."""
    tokens = words(count, seed, lang)
    sentences = [
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def corpus(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, lang, source)`` rows."""
    return small_frame(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with a single language and source, and IDs starting at 0."""
    return corpus(
        spark, [(doc_id, text, "north", "web") for doc_id, text in enumerate(texts)]
    )
