"""Extract the main text of web pages by classifying text blocks with a decision tree.

The method follows Kohlschütter, Fankhauser and Nejdl, "Boilerplate detection using shallow text features". The
tree uses the word counts and link densities of a block and its neighbours, plus structural features from the markup.
"""

from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from callpulse.llm.arrays import sizes_to_offsets
from callpulse.llm.columns import text_or_empty
from callpulse.llm.html_blocks import FEATURES, flatten
from callpulse.llm.learning import Tree, fit_tree
from callpulse.llm.texts import apply_block_udf


def fit_block_tree(
    examples: DataFrame, *, max_pages: int = 2000, depth: int = 7, min_leaf: int = 12
) -> Tree:
    """Train the block classifier on at most `max_pages` rows of `html` and `text` (one content block per line).

    Nulls in either column are treated as empty strings. A tree trained without positive examples rejects every block.
    """
    pages = examples.select(
        text_or_empty("html").alias("html"), text_or_empty().alias("text")
    )
    feature_matrices = [np.empty((0, len(FEATURES)))]
    labels = []
    for html, text in pages.orderBy(xxhash64("html", "text")).take(max_pages):
        blocks, features = flatten(html)
        content_lines = set(text.split("\n"))
        feature_matrices.append(features)
        labels += [block.text in content_lines for block in blocks]
    return fit_tree(
        np.concatenate(feature_matrices), np.array(labels, float), depth, min_leaf
    )


def _extract_main_text_batch(tree: Tree, pages: pa.Array) -> pa.Array:
    blocks, features = zip(*map(flatten, pages.to_pylist()))
    content_masks = np.split(
        tree.predict(np.concatenate(features)) >= 0.5,
        sizes_to_offsets(list(map(len, blocks)))[1:-1],
    )
    return pa.array(
        [
            "\n".join(block.text for block in compress(*page))
            for page in zip(blocks, content_masks)
        ],
        pa.string(),
    )


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add a `text` column with the blocks of the full `html` classified as content, one per line in page order.

    Character references are decoded, and whitespace or `<br>` within a block collapses to a single space. Null, empty
    and boilerplate-only pages yield an empty string. Rows are processed independently, including duplicates.
    """
    return pages.withColumn(
        "text",
        apply_block_udf(
            partial(_extract_main_text_batch, tree), "string", text_or_empty("html")
        ),
    )
