"""Reading a table of short items, such as benchmark questions, that all documents are held against."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_blocks(items: DataFrame, item_column: str, text_column: str, chars: int) -> Iterator[pa.Table]:
    """The items (columns item, text) in blocks of about ``chars`` characters; null texts are left out.

    There is one block at least, which may be empty. Blocks bound what is sent
    to the tasks at once, however long the table is.
    """
    rows = items.select(F.col(item_column).alias("item"), F.col(text_column).alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // chars + 1
    for block in range(blocks):
        yield rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
