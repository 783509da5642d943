"""Extract main text from web pages with a conditional random field that labels DOM leaf blocks as article or not.

Block features cover the enclosing tags and page sections, length, link density and position.
Neighbouring labels are decoded jointly, so a short line inside an article is kept and a long one
among adverts is dropped.
"""

from __future__ import annotations

import math
import zlib
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, inline, split, xxhash64

from tillhouse.llm.chain_crf import ChainCrf
from tillhouse.llm.corpus import evaluate_once, sanitize_text
from tillhouse.llm.html_blocks import leaf_blocks
from tillhouse.llm.page_layouts import PageGenerator
from tillhouse.llm.workers import apply_text_udf
from tillhouse.scratch import Scratch

BLOCK_SEPARATOR = "\n\n"

_SAMPLE_PARTITIONS = 32
_LABELLED_PAGES_TYPE = pa.list_(
    pa.struct({"html": pa.string(), "main_text": pa.string()})
)
_BLOCKS_TYPE = pa.list_(
    pa.struct({"text": pa.string(), "features": pa.list_(pa.string())})
)


def generate_training_pages(
    pages: DataFrame, *, sample: int = 400, layouts: int = 800
) -> DataFrame:
    """Generate training examples with ``html`` and ``main_text`` columns from an unlabelled crawl.

    At most ``sample`` pages are sampled by HTML hash. Pages with an ``article`` or ``main`` element are labelled
    from their markup. The sampled text is also used to build about ``layouts`` synthetic pages with other layouts.
    """
    spark = pages.sparkSession
    sample_df = Scratch(spark).keep(
        _sample_pages(pages.select("html").filter("html != ''"), sample)
    )
    generate = partial(
        _generate_examples, math.ceil(layouts / max(sample_df.count(), 1))
    )
    examples = apply_text_udf(
        spark, generate, "array<struct<html: string, main_text: string>>", "html"
    )
    return Scratch(spark).keep(sample_df.select(inline(examples)))


def train_extractor(labelled_df: DataFrame, *, sample: int = 2000) -> ChainCrf:
    """Fit a CRF on at most ``sample`` pages with ``html`` and ``main_text`` (blocks separated by blank lines)."""
    blocks = apply_text_udf(
        labelled_df.sparkSession,
        _extract_blocks,
        "array<struct<text: string, features: array<string>>>",
        "html",
    )
    sequences = (
        _sample_pages(labelled_df.select("html", "main_text"), sample)
        .select(
            split(sanitize_text("main_text"), BLOCK_SEPARATOR).alias("main"),
            evaluate_once(blocks).alias("blocks"),
        )
        .selectExpr(
            "blocks.features",
            "transform(blocks, block -> array_contains(main, block.text)) AS labels",
        )
        .toArrow()
    )
    return ChainCrf.fit(
        sequences["features"].combine_chunks(), sequences["labels"].combine_chunks()
    )


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Replace the ``html`` column with the extracted main ``text``, overwriting any existing ``text`` column.

    Blocks are in document order, separated by blank lines. The text is empty if the page has no
    article or the HTML is null. Malformed markup is parsed on a best-effort basis.
    """
    text = apply_text_udf(
        pages.sparkSession, partial(_predict_main_texts, model), "string", "html"
    )
    return pages.withColumn("text", text).drop("html")


def _sample_pages(pages: DataFrame, sample_size: int) -> DataFrame:
    """Sample the distinct pages with the smallest hashes.

    Only the hashes are sorted, which avoids shuffling full pages into a single task.
    """
    hashed_df = pages.withColumn("ticket", xxhash64(*pages.columns))
    sampled_hashes_df = (
        hashed_df.select("ticket").distinct().orderBy("ticket").limit(sample_size)
    )
    sample_df = (
        hashed_df.join(broadcast(sampled_hashes_df), "ticket").drop("ticket").distinct()
    )
    return sample_df.repartition(
        min(pages.sparkSession.sparkContext.defaultParallelism, _SAMPLE_PARTITIONS)
    )


def _generate_examples(layouts: int, pages: pa.Array) -> pa.Array:
    def build_page_examples(html: str) -> list[tuple[str, str]]:
        blocks = leaf_blocks(html)
        article_texts = [
            block.text
            for block in blocks
            if "clutter" not in block.features
            and not {"in:article", "in:main"}.isdisjoint(block.features)
        ]
        words = " ".join(block.text for block in blocks).split()
        synthetic_pages = [
            PageGenerator(words, zlib.crc32(html.encode()) + n).page()
            for n in range(layouts if words else 0)
        ]
        return (
            [(html, BLOCK_SEPARATOR.join(article_texts)), *synthetic_pages]
            if article_texts
            else synthetic_pages
        )

    return pa.array(map(build_page_examples, pages.to_pylist()), _LABELLED_PAGES_TYPE)


def _extract_blocks(pages: pa.Array) -> pa.Array:
    return pa.array(map(leaf_blocks, pages.to_pylist()), _BLOCKS_TYPE)


def _predict_main_texts(model: ChainCrf, pages: pa.Array) -> pa.Array:
    def predict_main_text(html: str) -> str:
        blocks = leaf_blocks(html)
        labels = model.decode([block.features for block in blocks])
        return BLOCK_SEPARATOR.join(
            block.text for block, is_main in zip(blocks, labels) if is_main
        )

    return pa.array(map(predict_main_text, pages.to_pylist()), pa.string())
