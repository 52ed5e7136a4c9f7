"""Views of Arrow text columns as flat byte arrays, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19


def text_blocks(
    batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut ``batch`` into runs of rows whose texts hold about ``limit`` bytes.

    Yields ``(rows, data, offsets)``: row ``i`` of ``rows`` has the UTF-8 bytes
    ``data[offsets[i]:offsets[i + 1]]``; a null text has none.  A text longer than
    ``limit`` is a block of its own, never cut.
    """
    if not batch.num_rows:
        return
    texts = pc.fill_null(batch.column(column), "")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        start, end = offsets[first], offsets[last]
        yield batch.slice(first, last - first), flat[start:end], offsets[first : last + 1] - start
        first = last
    # Workers share an executor's memory and live on, so what earlier batches took goes back.
    pa.default_memory_pool().release_unused()
