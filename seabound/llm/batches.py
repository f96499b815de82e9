"""Small parts of Arrow data, so that what Python holds does not grow with the size of a batch."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

TEXTS_AT_ONCE = 256


def parts(rows: pa.RecordBatch | pa.Array) -> Iterator[pa.RecordBatch | pa.Array]:
    """The rows in slices of at most 256; an empty slice if there are none.

    Memory that earlier work of the process left unused goes back to the machine first.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    for at in range(0, max(1, len(rows)), TEXTS_AT_ONCE):
        yield rows.slice(at, TEXTS_AT_ONCE)
