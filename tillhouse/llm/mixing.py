"""Mixing sources by temperature, to a budget of tokens. Built-in functions only.

A source with the share ``p`` of all tokens gets a weight in proportion to ``p ** exponent``: 1 keeps the
natural mix, and 0 makes all sources equal. Lowering the exponent raises both the entropy of the weights
and the repetition of the smallest source, so bisection finds where the first of them meets its limit.

The documents of a source are hashed into blocks. Each epoch goes through these blocks in another
seeded permutation, until the source's budget is spent; the last block is cut at a document. Only
sums per block are ever ranked, in two levels, so a huge source is never sorted or held by one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    shiftright,
    struct,
    xxhash64,
)

from tillhouse.llm.corpus import WORD_PATTERN, sanitize_text
from tillhouse.operators.lookup import lookup
from tillhouse.scratch import Scratch

# The columns that a mixture adds, in place of any that have these names.
PLACEMENT_COLUMNS = ("epoch", "block", "position")

# Without a target, the entropy goes this part of the way from that of the natural mix to that of equal weights.
_DEFAULT_ENTROPY_RATIO = 0.75
# One job tries all the midpoints that so many halvings could ask for.
_BISECTION_STEPS_PER_JOB = 6
_BISECTION_JOBS = 4
_BUCKET_BITS = 10


@dataclass(frozen=True)
class Mixture:
    """``sources`` has the ``tokens``, ``weight`` and ``budget`` of each source, ``draws`` each use of a block."""

    exponent: float
    sources: DataFrame
    draws: DataFrame
    seed: int

    def realise(self, docs: DataFrame) -> DataFrame:
        """One row for each use of one of the documents that the mixture was planned for, with its ``PLACEMENT``.

        ``epoch`` counts the uses of a document from 0. ``position`` is the part of its source's budget spent
        before its block, so reading in that order keeps the weights throughout. The tokens of a source
        are within half a document of its budget. Rows that share an id and a source are drawn together.
        """
        rows = docs.drop(*PLACEMENT_COLUMNS).select(
            "doc_id", _source_key(), struct("*").alias("row")
        )
        drawn = lookup(
            _assign_blocks(rows, self.sources, self.seed),
            self.draws,
            "block_key",
            spread_by=["doc_id"],
        )
        within_budget = isnull("last_ticket") | (
            _shuffle_key(self.seed) <= col("last_ticket")
        )
        return drawn.filter(within_budget).select("row.*", *PLACEMENT_COLUMNS)


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``n_tokens`` as a stored table, with the words between white space as tokens."""
    sizes = docs.select(
        "doc_id",
        "source",
        regexp_count(sanitize_text(), lit(WORD_PATTERN)).alias("n_tokens"),
    )
    return Scratch(docs.sparkSession).keep(
        sizes.withColumn("n_tokens", col("n_tokens").cast("long"))
    )


def plan_mixture(
    sizes: DataFrame,
    *,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    block_tokens: int = 1 << 16,
    seed: int = 0,
) -> Mixture:
    """Plan the mix of documents with ``doc_id``, ``source`` and ``n_tokens``, by words or by any tokenizer.

    ``budget`` is by default the size of the corpus. The exponent is the least from 0 to 1 at which the weights
    have at most ``target_entropy`` bits and no source is read more than ``max_epochs`` times; 1 if the natural
    mix is already more even. A null source is a source of its own. One without tokens gets no weight, and
    null or negative counts are 0. A budget beyond ``max_epochs`` of the whole corpus is a ``ValueError``.
    """
    results = Scratch(sizes.sparkSession)
    sizes = sizes.select(
        "doc_id",
        "source",
        _source_key(),
        expr("greatest(bigint(n_tokens), 0) AS n_tokens"),
    )
    totals = sizes.groupBy("source_key", "source").agg(
        F.sum("n_tokens").alias("tokens")
    )
    totals = results.keep(totals.filter("tokens > 0"))
    corpus, count, log_sum = totals.selectExpr(
        "nvl(sum(tokens), 0)", "count(*)", "sum(tokens * log2(tokens))"
    ).first()
    budget = corpus if budget is None else budget
    if budget < 0 or corpus and budget > max_epochs * corpus:
        raise ValueError(
            f"the budget must lie between 0 and {max_epochs} times the {corpus} tokens of the corpus"
        )
    if count and target_entropy is None:
        natural = math.log2(corpus) - log_sum / corpus
        target_entropy = natural + _DEFAULT_ENTROPY_RATIO * (math.log2(count) - natural)
    exponent = (
        _bisect_exponent(totals, budget, target_entropy, max_epochs) if count else 1.0
    )

    power = F.pow("tokens", exponent)
    weight = power / lit(totals.agg(F.sum(power)).first()[0])
    sources = totals.withColumns(
        {
            "weight": weight,
            "budget": least(F.round(weight * budget), col("tokens") * max_epochs).cast(
                "long"
            ),
            "blocks": ceil(col("tokens") / block_tokens),
        }
    )
    with Scratch(sizes.sparkSession) as scratch:
        draws = results.keep(
            _plan_block_draws(_assign_blocks(sizes, sources, seed), seed, scratch)
        )
    return Mixture(exponent, sources, draws, seed)


def _source_key() -> Column:
    return xxhash64(isnull("source"), "source").alias("source_key")


def _shuffle_key(seed: int) -> Column:
    """The order of the documents within a block."""
    return xxhash64(lit(seed), "epoch", "doc_id")


def _assign_blocks(rows: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    return (
        lookup(rows, sources.drop("source"), "source_key", spread_by=["doc_id"])
        .withColumn("block", pmod(xxhash64(lit(seed), "doc_id"), "blocks"))
        .withColumn("block_key", xxhash64("source_key", "block"))
    )


def _bisect_exponent(
    totals: DataFrame, budget: int, target_entropy: float, max_epochs: float
) -> float:
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_JOBS):
        step = (high - low) / 2**_BISECTION_STEPS_PER_JOB
        trials = explode(
            lit([low + n * step for n in range(2**_BISECTION_STEPS_PER_JOB)])
        )
        allowed = (
            totals.select("tokens", trials.alias("exponent"))
            .withColumn("power", F.pow("tokens", "exponent"))
            .groupBy("exponent")
            .agg(
                expr(
                    "log2(sum(power)) - sum(power * log2(power)) / sum(power) AS entropy"
                ),
                expr(f"{budget} * max(power / tokens) / sum(power) AS epochs"),
            )
            .filter(
                (col("entropy") <= target_entropy + 1e-12)
                & (col("epochs") <= max_epochs)
            )
        )
        high = min((trial.exponent for trial in allowed.collect()), default=high)
        if high == 0:
            break
        low = high - step
    return high


def _plan_block_draws(placed: DataFrame, seed: int, scratch: Scratch) -> DataFrame:
    """A row for each epoch in which a block is read: whole, or up to the document with its ``last_ticket``."""
    turns = scratch.keep(
        placed.groupBy("source_key", "block_key", "tokens", "budget")
        .agg(F.sum("n_tokens").alias("size"))
        .filter("budget > 0")
        .withColumn("epoch", expr("explode(sequence(0, int((budget - 1) DIV tokens)))"))
        .withColumn("turn", xxhash64(lit(seed), "epoch", "block_key"))
        .withColumn("shelf", shiftright("turn", 64 - _BUCKET_BITS))
    )
    shelves = (
        turns.groupBy("source_key", "epoch", "shelf")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "earlier",
            expr(
                "sum(size) OVER (PARTITION BY source_key ORDER BY epoch, shelf) - size"
            ),
        )
        .drop("size")
    )
    on_shelf = "sum(size) OVER (PARTITION BY source_key, epoch, shelf ORDER BY turn, block_key) - size"
    # A block without tokens at the very end of an epoch still belongs to it.
    read = scratch.keep(
        turns.join(shelves, ["source_key", "epoch", "shelf"])
        .withColumn("unspent", expr(f"budget - earlier - ({on_shelf})"))
        .filter("unspent > 0 OR unspent = size")
        .selectExpr(
            "block_key",
            "epoch",
            "1 - unspent / budget AS position",
            "unspent",
            "size <= unspent AS whole",
        )
    )
    cut = (
        placed.join(read.filter("NOT whole"), "block_key")
        .groupBy(
            "block_key",
            "epoch",
            "position",
            "unspent",
            _shuffle_key(seed).alias("ticket"),
        )
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn(
            "middle",
            expr("sum(size) OVER (PARTITION BY block_key ORDER BY ticket) - size / 2"),
        )
        .filter("middle <= unspent")
        .groupBy("block_key", "epoch", "position")
        .agg(F.max("ticket").alias("last_ticket"))
    )
    whole = read.filter("whole").select("block_key", "epoch", "position")
    return whole.unionByName(cut, allowMissingColumns=True)
