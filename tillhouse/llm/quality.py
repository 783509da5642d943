"""Rejecting documents whose statistics are far from those of their kind. Built-in functions only.

Two fixed rules first reject texts that are very short or mostly repeat themselves. The others are
described by six statistics, transformed to be roughly normal, and held against the robust centre and
covariance of their language and source. So what is usual for code or for German is not junk there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat_ws,
    explode,
    expr,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
)

from tillhouse.llm.corpus import WORD_PATTERN, evaluate_once, sanitize_text
from tillhouse.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    with_mahalanobis_distance,
)
from tillhouse.operators.lookup import lookup
from tillhouse.scratch import Scratch

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each statistic, with a spread so small that it means nothing even where a cohort varies less.
_FEATURE_FLOORS = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.05,
    "sqrt(n_non_letters / word_chars)": 0.07,
    "sqrt(n_dup_lines / n_lines)": 0.2,
    "sqrt(n_repeat_words / n_words)": 0.15,
}


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns named in ``keep`` and the counts of each text, all 0 for a text without words.

    Words lie between ASCII white space. ``word_chars`` counts their code points; of those, ``n_symbols``
    are one of ``#*$%&|<>``, ``n_capitals`` are upper case and ``n_non_letters`` are no letters. ``n_lines``
    counts the lines with a word, and ``n_dup_lines`` those equal to an earlier one. ``n_repeat_words``
    counts the words within any three consecutive words that occur more than once.
    """
    counted = docs.select(*keep, evaluate_once(sanitize_text()).alias("text")).select(
        "*",
        evaluate_once(regexp_extract_all("text", lit(WORD_PATTERN), 0)).alias("words"),
    )
    # Sorting puts equal triples side by side, in time that a long text can afford.
    triples = """sort_array(CAST(
        arrays_zip(words, slice(words, 2, size(words)), slice(words, 3, size(words)), sequence(0, size(words)))
        AS array<struct<a: string, b: string, c: string, start: int>>))"""
    as_before = " AND ".join(
        f"triples[i].{word} = get(triples, i - 1).{word}" for word in "cba"
    )
    both = ", ".join(
        f"sequence(triples[{i}].start, triples[{i}].start + 2)" for i in ("i - 1", "i")
    )
    covered = expr(
        f"flatten(transform(filter(triples.start, i -> {as_before}), i -> concat({both})))"
    )
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    # The little that is left without plain letters and white space is quick to go through three times.
    unusual = regexp_replace("text", r"[a-z \t\n\x0B\f\r]+", "")
    parts = struct(
        lines.alias("lines"), expr(triples).alias("triples"), unusual.alias("unusual")
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("unusual", lit("[#*$%&|<>]")),
        "n_capitals": regexp_count("unusual", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count("unusual", lit(r"[^\p{L}\p{M}]")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(array_distinct(covered)),
    }
    return (
        counted.select("*", evaluate_once(parts).alias("parts"))
        .select(*counted.columns, "parts.*")
        .select(
            *keep, *(count.cast("long").alias(name) for name, count in counts.items())
        )
    )


def evaluate_quality(
    docs: DataFrame,
    *,
    least_words: int = 50,
    most_repeated_percent: int = 50,
    false_alarms: float = 1e-4,
    least_cohort: int = 30,
) -> DataFrame:
    """``doc_id``, the ``COUNTS``, ``base_failed``, ``kept`` and the squared Mahalanobis ``distance``.

    ``base_failed`` marks the texts that the fixed rules reject. All others shape the estimates, and are
    kept unless they lie further out than the share ``false_alarms`` of a normal cloud would. A null ``lang``
    or ``source`` is a value like any other. Documents with fewer than ``least_cohort`` of their kind are held
    against their whole language, or else the whole corpus. In a corpus that small they are kept, without a distance.
    """
    results = Scratch(docs.sparkSession)
    rows = results.keep(text_statistics(docs, "doc_id", "lang", "source")).selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        f"n_words < {max(least_words, 1)} OR 100 * n_repeat_words > {most_repeated_percent} * n_words AS base_failed",
        "xxhash64(isnull(lang), lang) AS language",
        "xxhash64(isnull(lang), lang, isnull(source), source) AS kind",
        *(
            f"if(base_failed, NULL, {statistic}) AS x{i}"
            for i, statistic in enumerate(_FEATURE_FLOORS)
        ),
    )
    cohorts = results.keep(
        _assign_cohorts(rows.filter("NOT base_failed"), least_cohort)
    )
    rows = results.keep(
        lookup(rows.drop("language"), cohorts, "kind", "left", spread_by=["doc_id"])
    )
    coordinates = (f"x{i}" for i in range(len(_FEATURE_FLOORS)))
    points = rows.filter("NOT base_failed").select(
        explode("shapes").alias("cohort"), "doc_id", *coordinates
    )
    estimates = fit_robust_covariance(points, list(_FEATURE_FLOORS.values()), results)
    limit = chi_square_quantile(1 - false_alarms, len(_FEATURE_FLOORS))
    return with_mahalanobis_distance(
        rows.drop("shapes"), estimates, len(_FEATURE_FLOORS)
    ).selectExpr(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        f"NOT base_failed AND nvl(distance, 0) <= {limit} AS kept",
        "distance",
    )


def _assign_cohorts(rows: DataFrame, least: int) -> DataFrame:
    """For each ``kind`` of document, the ``cohort`` that judges it and the cohorts whose estimates it ``shapes``."""
    kinds = rows.groupBy("language", "kind").count()
    languages = kinds.groupBy("language").agg(
        F.sum("count").alias("size"), F.min("count").alias("smallest_kind")
    )
    corpus = languages.selectExpr(
        f"if(sum(size) >= {least} AND min(size) < {least}, 0L, NULL)"
    ).scalar()
    levels = array(
        expr(f"if(count >= {least}, kind, NULL)"),
        expr(f"if(size >= {least} AND smallest_kind < {least}, language, NULL)"),
        "corpus",
    )
    return (
        kinds.join(languages.withColumn("corpus", corpus), "language")
        .select("kind", array_compact(levels).alias("shapes"))
        .withColumn("cohort", get("shapes", 0))
    )
