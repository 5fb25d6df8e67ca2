"""Extract the article of web pages, without what stands around it."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.block_chain import BlockLabels, learn_labels
from ledgerlens.llm.page_blocks import leaf_blocks
from ledgerlens.llm.page_layouts import labelled_pages

#: Labelled pages that the built-in model learns from.
TRAINING_PAGES = 600
#: Characters of extracted text that a task holds before it passes them on.
HELD_CHARACTERS = 1 << 24


@functools.lru_cache(maxsize=1)
def built_in_labels() -> BlockLabels:
    """A model of common page layouts, fitted once per process in some seconds."""
    return learn_labels(labelled_pages(TRAINING_PAGES))


def article_text(page: str, labels: BlockLabels) -> str:
    """The article blocks of one page in order, joined by blanks."""
    blocks = leaf_blocks(page, labels.known())
    return " ".join(block.text for block, inside in zip(blocks, labels.article(blocks), strict=True) if inside)


def extract_articles(pages: DataFrame, labels: BlockLabels | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``).

    Menus, page headers, footers, sidebars, notices, adverts, forms and reader comments are
    left out, as are scripts, styles and markup.  ``labels`` is the model that tells blocks
    apart, by default one of common layouts; :func:`learn_labels` fits it to your own pages.
    Character references are decoded and white space within a block is one blank.

    A null or empty page, and one without an article, gives an empty text.  Repeated rows
    are treated alike, other columns are not read, and an empty table gives no rows.
    """
    labels = labels or built_in_labels()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            first, held = 0, 0
            for i, page in enumerate(batch.column("html"), 1):
                texts.append(article_text(page.as_py() or "", labels))
                held += len(texts[-1])
                if held > HELD_CHARACTERS or i == len(batch):
                    rows = batch.slice(first, len(texts))
                    columns = [rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])
                    texts, first, held = [], i, 0

    wanted = pages.select(F.col("page_id").cast("long").alias("page_id"), *[F.col(c).cast("string").alias(c) for c in ("url", "html")])
    return wanted.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
