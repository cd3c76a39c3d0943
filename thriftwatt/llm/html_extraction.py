"""Extract the main text of web pages by classifying leaf blocks with a conditional random field."""

import zlib
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thriftwatt.errors import require_positive
from thriftwatt.llm.corpus import compact_partitions
from thriftwatt.llm.crf import Chain, ChainModel, fit_chains
from thriftwatt.llm.html_blocks import FEATURE_BITS, extract_leaf_blocks
from thriftwatt.llm.html_layouts import generate_synthetic_page
from thriftwatt.llm.tasks import Columns, map_texts
from thriftwatt.storage.workspace import checkpoint

_LABELLED_SCHEMA = "html string, main_blocks array<int>"
_CHAINS_SCHEMA = "features array<bigint>, edges array<boolean>, labels array<boolean>"
_BLOCKS_PER_CHAIN = 48
_NON_CONTENT_MASK = FEATURE_BITS["furniture"] | FEATURE_BITS["outside_marked"]
# Truncation limits for articles, since a synthetic layout only needs an excerpt.
_RESTYLED_BLOCKS, _RESTYLED_CHARS = 16, 600


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Return each row's page_id, url and text: the main-text blocks of its full `html`, one per line.

    A page that is null, empty or has no main text yields an empty string. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input produces empty output.
    """
    input_df = pages.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), _valid_utf8_html()
    )
    return map_texts(
        input_df,
        partial(_extract_batch, model),
        "page_id bigint, url string, text string",
        text="html",
    )


def main_text(html: str | None, model: ChainModel) -> str:
    """Extract the main text of a single page."""
    blocks = extract_leaf_blocks(html)
    labels = model.decode(
        [block.features for block in blocks], [block.is_adjacent for block in blocks]
    )
    return "\n".join(block.text for block, is_main in zip(blocks, labels) if is_main)


def fit_extractor(labelled_df: DataFrame, *, max_chains: int = 2000) -> ChainModel:
    """Train on (html, main_blocks) rows, where main_blocks indexes the main-text blocks from `extract_leaf_blocks`.

    Pages are split into chains of 48 blocks, and up to `max_chains` are sampled by hash. Pages with null
    labels are ignored. Without training data, the model keeps all non-boilerplate blocks.
    """
    require_positive(max_chains=max_chains)
    pages = labelled_df.where(F.col("main_blocks").isNotNull()).select(
        _valid_utf8_html(), "main_blocks"
    )
    chains = map_texts(pages, _build_chains, _CHAINS_SCHEMA, text="html")
    sampled_chains = [
        Chain(*row)
        for row in chains.orderBy(F.xxhash64(*chains.columns))
        .limit(max_chains)
        .collect()
    ]
    return fit_chains(
        sampled_chains
        or [
            Chain([FEATURE_BITS["always"]], [0], [1]),
            Chain([FEATURE_BITS["always"] | FEATURE_BITS["furniture"]], [0], [0]),
        ]
    )


def label_by_markup(
    pages: DataFrame, *, max_pages: int = 400, n_layouts: int = 3
) -> DataFrame:
    """Generate weakly labelled training pages for `fit_extractor` from an unlabelled crawl.

    Samples up to `max_pages` by hash and derives labels for those with an `article` or `main` element.
    Each article is also rendered in `n_layouts` synthetic layouts, where its position is known.
    """
    require_positive(max_pages=max_pages)
    # Sample the hashes first, so that each task does not have to emit `max_pages` full pages.
    hashed_pages = (
        pages.select(_valid_utf8_html())
        .where("html != ''")
        .withColumn("hash", F.xxhash64("html"))
    )
    sampled_hashes = (
        hashed_pages.select("hash").distinct().orderBy("hash").limit(max_pages)
    )
    sampled_pages = (
        hashed_pages.join(F.broadcast(sampled_hashes), "hash").select("html").distinct()
    )
    return checkpoint(
        map_texts(
            compact_partitions(sampled_pages),
            partial(_label_batch, n_layouts),
            _LABELLED_SCHEMA,
            text="html",
        )
    )


def _valid_utf8_html() -> Column:
    return F.make_valid_utf8(F.col("html").cast("string")).alias("html")


def _label_batch(n_layouts: int, batch: pa.RecordBatch) -> Columns:
    examples = []
    for html in batch["html"].to_pylist():
        blocks = extract_leaf_blocks(html)
        content_blocks = {
            index: block
            for index, block in enumerate(blocks)
            if not block.features & _NON_CONTENT_MASK
        }
        if any(
            block.features & (FEATURE_BITS["article"] | FEATURE_BITS["main"])
            for block in content_blocks.values()
        ):
            examples.append(
                (
                    html,
                    [
                        index
                        for index, block in content_blocks.items()
                        if not block.features & FEATURE_BITS["link"]
                    ],
                )
            )
        if article := [
            block.text[:_RESTYLED_CHARS].strip() for block in content_blocks.values()
        ][:_RESTYLED_BLOCKS]:
            examples += [
                generate_synthetic_page(article, zlib.crc32(html.encode(), layout))
                for layout in range(n_layouts)
            ]
    return [html for html, _ in examples], [indices for _, indices in examples]


def _build_chains(batch: pa.RecordBatch) -> Columns:
    features, edges, labels = [], [], []
    for html, indices in zip(
        batch["html"].to_pylist(), batch["main_blocks"].to_pylist()
    ):
        blocks, main_indices = extract_leaf_blocks(html), set(indices)
        for start in range(0, len(blocks), _BLOCKS_PER_CHAIN):
            chain = blocks[start : start + _BLOCKS_PER_CHAIN]
            features.append([block.features for block in chain])
            edges.append([block.is_adjacent for block in chain])
            labels.append([start + step in main_indices for step in range(len(chain))])
    return features, edges, labels


def _extract_batch(model: ChainModel, batch: pa.RecordBatch) -> Columns:
    return (
        batch["page_id"],
        batch["url"],
        [main_text(html, model) for html in batch["html"].to_pylist()],
    )
