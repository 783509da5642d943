"""Detect multiline CSV records without reading a whole file in a single task.

Only lines containing a double quote can open or close a multiline record, so only those are sorted. A task
cannot know whether its split starts inside a quoted field, so it evaluates both cases; a pass over one
row per split then resolves the actual state (Ge et al., "Speculative distributed CSV data parsing for big
data analytics", 2019, describe this as the two-pass approach).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lag, last, max_by, when

from tillhouse.functions.csv_text import (
    is_invalid_quote_continuation,
    ends_inside_quotes,
)
from tillhouse.scratch import Scratch

# A split is the byte range that one task reads from one part file.
SPLIT_KEYS = ["part", "split_start"]


def assemble_multiline_records(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the first line of each multiline record, with the full ``text`` and the ``positions`` of all its lines."""
    spans = _record_spans(_with_quote_state(lines.filter(col("text").contains('"'))))
    span_lines = scratch.keep(
        spans.selectExpr(
            "part", "opens_at", "explode(sequence(opens_at, closes_at)) AS line_no"
        )
    )
    return scratch.keep(
        lines.join(span_lines, ["part", "line_no"])
        .groupBy("kind", "part", "header_line", "opens_at")
        .agg(
            expr(
                "sort_array(collect_list(struct(line_no, split_start, position, text, line_end))) AS lines"
            )
        )
        .selectExpr(
            "kind",
            "part",
            "header_line",
            "opens_at AS line_no",
            "lines[0].split_start AS split_start",
            "lines[0].position AS position",
            "lines.position AS positions",
            "concat_ws('', transform(lines, (own, i) -> concat_ws('', get(lines, i - 1).line_end, own.text))) AS text",
        )
    )


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add ``starts_inside`` and ``ends_inside``, flagging whether each line starts or ends inside a quoted field.

    If a line is not a valid continuation of a quoted field, the open quote is treated as unmatched and the state resets.
    """
    split_window = Window.partitionBy(*SPLIT_KEYS).orderBy("line_no")
    part_window = Window.partitionBy("part").orderBy("split_start")
    resets_state = is_invalid_quote_continuation("text")
    state_if_outside = ends_inside_quotes("text")
    state_if_inside = when(resets_state, state_if_outside).otherwise(
        ends_inside_quotes("text", starts_inside=True)
    )
    lines = lines.withColumns(
        {
            "afresh": resets_state,
            "if_outside": state_if_outside,
            "if_inside": state_if_inside,
        }
    )
    lines = _accumulate_quote_states(lines, split_window)
    split_states = (
        lines.groupBy(*SPLIT_KEYS)
        .agg(
            *(
                max_by(state, "line_no").alias(state)
                for state in ("if_outside", "if_inside")
            )
        )
        .transform(_accumulate_quote_states, part_window)
        .select(
            *SPLIT_KEYS,
            lag("if_outside", default=False).over(part_window).alias("split_inside"),
        )
    )
    return (
        lines.join(split_states, SPLIT_KEYS)
        .withColumn("ends_inside", expr("if(split_inside, if_inside, if_outside)"))
        .withColumn(
            "starts_inside",
            ~col("afresh")
            & coalesce(lag("ends_inside").over(split_window), "split_inside"),
        )
    )


def _accumulate_quote_states(steps: DataFrame, order: WindowSpec) -> DataFrame:
    """Compose the per-step quote state transitions (``if_outside``, ``if_inside``) cumulatively over the window.

    Each step preserves the state, toggles it, or sets it to a constant. The cumulative state is therefore
    the most recent constant, flipped once for every subsequent toggle.
    """
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base_state = expr("CASE WHEN if_outside = if_inside THEN if_outside != flipped END")
    return (
        steps.withColumn(
            "flipped",
            count_if(expr("if_outside AND NOT if_inside")).over(running_window) % 2
            == 1,
        )
        .withColumn("settled", last(base_state, ignorenulls=True).over(running_window))
        .withColumns(
            {
                "if_outside": expr("coalesce(settled, false) != flipped"),
                "if_inside": expr("coalesce(settled, true) != flipped"),
            }
        )
    )


def _record_spans(lines: DataFrame) -> DataFrame:
    """Return the first and last line number of each multiline record. An unclosed quote produces no span."""
    boundaries = lines.filter("starts_inside != ends_inside").selectExpr(
        *SPLIT_KEYS, "line_no", "struct(line_no, starts_inside AS closes) AS edge"
    )
    next_split_boundaries = (
        boundaries.groupBy(*SPLIT_KEYS)
        .agg(F.min("edge").alias("edge"))
        .selectExpr(
            *SPLIT_KEYS,
            "lead(edge) OVER (PARTITION BY part ORDER BY split_start) AS beyond",
        )
    )
    return (
        boundaries.join(next_split_boundaries, SPLIT_KEYS)
        .withColumn(
            "next",
            expr(
                "nvl(lead(edge) OVER (PARTITION BY part, split_start ORDER BY line_no), beyond)"
            ),
        )
        .filter("NOT edge.closes AND next.closes")
        .selectExpr("part", "line_no AS opens_at", "next.line_no AS closes_at")
    )
