"""Detect and remove benchmark contamination in a corpus, using only built-in Spark functions.

Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased, so matching
ignores punctuation and formatting. A benchmark *n-gram* is any ``ngram_size`` consecutive words of an item,
or all the words of a shorter item.

The corpus is prefiltered map-side against a broadcast set of hashes, and only the candidates are checked
for an exact match. Five consecutive 10-grams all share the same six words, their *core*. The set holds
the hash of every such core in the benchmark, so one probe can rule out five n-grams with no false negatives.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    collect_set,
    concat,
    explode,
    expr,
    isnotnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    transform,
    translate,
    when,
)

from tillhouse.llm.corpus import (
    identity,
    evaluate_once,
    sanitize_text,
    join_findings,
    replace_text,
)
from tillhouse.scratch import Scratch

DEFAULT_NGRAM_SIZE = 10
# About 400 MB as a hash table. Above this limit, corpus segments use a shuffle join instead.
MAX_BROADCAST_NGRAMS = 16_000_000

_WORD_PATTERN = r"[0-9A-Za-z\x80-\x{10FFFF}]+"
_SEPARATOR_PATTERN = r"[^0-9A-Za-z\x80-\x{10FFFF}]*"
# For a given n-gram length: the number of n-grams covered by one probe, and the word count of their core.
_STRIDE_EXPR = "shiftright(length + 1, 1)"
_CORE_LENGTH_EXPR = f"(length - {_STRIDE_EXPR} + 1)"


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = DEFAULT_NGRAM_SIZE,
    *,
    broadcast_windows: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Report ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``items`` for each document.

    ``benchmark`` has ``item_id`` and ``text``. ``n_hit`` counts the words covered by a matching n-gram.
    ``spans`` are the zero-based, end-exclusive ranges of those words, and ``items`` are the sorted ids
    of the matching benchmark items. Items without words never match, and null ids are omitted.
    """
    return join_findings(
        docs.select("doc_id", "text"),
        _find_ngram_matches(docs, benchmark, ngram_size, broadcast_windows),
    ).select(
        "row.doc_id",
        regexp_count(sanitize_text("row.text"), lit(_WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("items", array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = DEFAULT_NGRAM_SIZE,
    *,
    broadcast_windows: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram."""
    return (
        join_findings(
            docs, _find_ngram_matches(docs, benchmark, ngram_size, broadcast_windows)
        )
        .filter("n_hit IS NULL")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = DEFAULT_NGRAM_SIZE,
    *,
    broadcast_windows: int = MAX_BROADCAST_NGRAMS,
) -> DataFrame:
    """Return all documents with contaminated words and their trailing separators removed."""
    text = sanitize_text("row.text")
    words_with_separators = regexp_extract_all(
        text, lit(_WORD_PATTERN + _SEPARATOR_PATTERN), 0
    )
    joined = join_findings(
        docs, _find_ngram_matches(docs, benchmark, ngram_size, broadcast_windows)
    ).select(
        "row",
        "spans",
        evaluate_once(when(isnotnull("spans"), words_with_separators)).alias("pieces"),
    )
    clean_fragments = expr(
        "zip_with(array_prepend(spans.end, 0), array_append(spans.start, size(pieces)),"
        " (first, stop) -> array_join(slice(pieces, first + 1, stop - first), ''))"
    )
    prefix = regexp_extract(text, f"^{_SEPARATOR_PATTERN}", 0)
    return replace_text(
        joined,
        when(isnotnull("spans"), concat(prefix, array_join(clean_fragments, ""))),
    )


def _words() -> Column:
    """Tokenise the text, using ``lower`` on pure ASCII, where it is equivalent to ``translate`` but much faster.

    The lambda keeps this expression out of the scan's generated method, which would otherwise be too large to compile.
    """

    def extract_words(text: Column) -> Column:
        translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
        lowercased = when(octet_length(text) == length(text), lower(text)).otherwise(
            translated
        )
        return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)

    return explode(transform(array(sanitize_text()), extract_words)).alias("words")


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per n-gram of ``length`` words, with its start offset in ``place``."""
    with_offsets = df.withColumn(
        "place", expr("explode(sequence(0, size(words) - length))")
    )
    return with_offsets.withColumn("words", expr("slice(words, place + 1, length)"))


def _build_segments(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Split documents into segments of ``words`` whose n-grams share a ``core``, with the start offset in ``first``."""
    return (
        docs.select(identity(), _words())
        .withColumn("length", explode(lit(lengths).cast("array<int>")))
        .filter("length <= size(words)")
        .withColumn(
            "first", expr(f"explode(sequence(0, size(words) - length, {_STRIDE_EXPR}))")
        )
        .withColumn(
            "core",
            expr(
                f"xxhash64(slice(words, first + {_STRIDE_EXPR}, {_CORE_LENGTH_EXPR}))"
            ),
        )
        .withColumn(
            "words", expr(f"slice(words, first + 1, length + {_STRIDE_EXPR} - 1)")
        )
    )


def _find_ngram_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, broadcast_windows: int
) -> DataFrame:
    """Materialise one row per document ``identity`` that contains a benchmark n-gram."""
    if ngram_size < 1:
        raise ValueError("a window must have at least one word")
    spark = docs.sparkSession
    items = benchmark.select("item_id", _words()).withColumn(
        "length", least(size("words"), lit(ngram_size))
    )
    ngram_text = array_join("words", " ").alias("window")
    with Scratch(spark) as scratch:
        benchmark_ngrams = scratch.keep(
            _explode_ngrams(items.filter("length > 0"))
            .groupBy(ngram_text, "length")
            .agg(array_sort(collect_set("item_id")).alias("items"))
        )
        counts_by_length = dict(benchmark_ngrams.groupBy("length").count().collect())
        core_hashes = benchmark_ngrams.selectExpr(
            "*", f"explode(sequence(1, {_STRIDE_EXPR})) AS first"
        ).selectExpr(
            f"xxhash64(slice(split(window, ' '), first, {_CORE_LENGTH_EXPR})) AS core"
        )
        core_hashes = (
            broadcast(core_hashes.distinct())
            if sum(counts_by_length.values()) <= broadcast_windows
            else core_hashes.distinct()
        )
        candidate_segments = scratch.keep(
            _build_segments(docs, sorted(counts_by_length)).join(core_hashes, "core")
        )
        candidates = _explode_ngrams(candidate_segments).select(
            "identity", expr("first + place AS start"), ngram_text
        )
        return Scratch(spark).keep(
            _aggregate_matches(candidates.join(benchmark_ngrams, "window"))
        )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Aggregate matches per document. Each group's state is bounded by the document length and benchmark size."""
    positions = "sort_array(array_distinct(flatten(collect_set(sequence(start, start + length - 1)))))"
    return (
        matches.groupBy("identity")
        .agg(
            expr(f"{positions} AS hit"),
            expr("array_sort(array_distinct(flatten(collect_set(items)))) AS items"),
        )
        .selectExpr(
            "identity",
            "items",
            "bigint(size(hit)) AS n_hit",
            "zip_with(filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),"
            " filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),"
            " (first, last) -> named_struct('start', first, 'end', last + 1)) AS spans",
        )
    )
