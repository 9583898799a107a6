"""Apply a Python function to a text column in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters handed to a function at once; one longer text is a batch of its own.
BATCH_CHARS = 4_000_000


def text_slices(texts: pa.Array, limit: int = BATCH_CHARS) -> Iterator[list[str]]:
    """The texts as lists of about ``limit`` characters each; null becomes the empty text."""
    out: list[str] = []
    size = 0
    for value in texts:
        text = value.as_py() or ""
        out.append(text)
        size += len(text)
        if size >= limit:
            yield out
            out, size = [], 0
    if out:
        yield out


def text_udf(function: Callable[[list[str]], list], result: pa.DataType, sql_type: str,
             finish: Callable[[], None] | None = None) -> Callable[[Column], Column]:
    """A column function that maps lists of texts to lists of values of the Arrow type ``result``.

    ``finish`` runs at the end of each task, to free what the Python process would keep for later ones.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            for texts in batches:
                # Results leave in slices, so those of a large batch are never held together.
                for part in text_slices(texts):
                    yield pa.array(function(part), type=result)
        finally:
            if finish:
                finish()
            pa.default_memory_pool().release_unused()

    apply.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, sql_type)
