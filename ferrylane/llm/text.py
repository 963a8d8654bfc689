"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrylane.session import shared_checkpoint_dir

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    For a text of one-byte characters ``lower`` does just that, and much faster.
    """
    one_byte = F.octet_length(text) == F.char_length(text)
    return F.when(one_byte, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the cluster's shared checkpoint folder."""
    shared_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def text_blocks(batches: Iterable[pa.RecordBatch], most: int = 1_000_000) -> Iterator[tuple[list, list[str]]]:
    """Yield (ids, texts) of whole documents, about ``most`` characters at a time.

    The first column of each batch is the id and the second the text; a null text
    counts as empty. A longer text comes alone.
    """
    for batch in batches:
        ids, texts, size = [], [], 0
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            text = text or ""
            if texts and size + len(text) > most:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(key)
            texts.append(text)
            size += len(text)
        if texts:
            yield ids, texts
