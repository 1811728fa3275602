"""Extract the main text from a DataFrame of HTML pages."""

from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revtide.llm.batches import Columns, sanitize_text, with_computed_columns
from revtide.llm.extraction.blocks import extract_leaf_blocks
from revtide.llm.extraction.labeller import BLOCK_SEPARATOR, BlockLabeller, fit_labeller
from revtide.llm.extraction.layouts import generate_synthetic_pages


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, html_column: str = "html"
) -> DataFrame:
    """Add ``text`` (the blocks labelled as main text), ``n_blocks`` and ``n_main_blocks`` columns.

    Blocks with a probability of at least 0.5 are joined in order, separated by a blank line. Pages
    are parsed in full, including malformed HTML. A null or empty page produces an empty string.
    """
    schema = "text string, n_blocks long, n_main_blocks long"
    return with_computed_columns(
        pages, sanitize_text(html_column), schema, partial(_extract_batch, labeller)
    )


def train_labeller(
    labelled_df: DataFrame, max_training_pages: int = 2_000
) -> BlockLabeller:
    """Train on at most ``max_training_pages`` rows of (html, text), sampled by hash.

    ``text`` is the expected output of :func:`extract_main_text` for the page. Rows with a null in
    either column are ignored.
    """
    sample_df = (
        labelled_df.select("html", "text").dropna().orderBy(F.xxhash64("html", "text"))
    )
    return fit_labeller(sample_df.take(max_training_pages))


@cache
def starter_labeller() -> BlockLabeller:
    """Return a labeller trained on synthetic pages, for use until labelled data is available."""
    return fit_labeller(generate_synthetic_pages())


def _extract_batch(labeller: BlockLabeller, htmls: pa.Array) -> Columns:
    pages = [extract_leaf_blocks(html) for html in htmls.to_pylist()]
    is_main = iter(labeller.probabilities(pages) >= 0.5)
    main_blocks = [[block.text for block in page if next(is_main)] for page in pages]
    return {
        "text": [BLOCK_SEPARATOR.join(blocks) for blocks in main_blocks],
        "n_blocks": [len(page) for page in pages],
        "n_main_blocks": [len(blocks) for blocks in main_blocks],
    }
