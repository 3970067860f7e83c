"""Dense counts and sums over a whole corpus, without passing the corpus through one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_CHUNK = 1 << 14


def corpus_sums(docs: DataFrame, partial: Callable[[Iterable[pa.RecordBatch]], np.ndarray],
                length: int, dtype: str) -> np.ndarray:
    """Add up the arrays of ``length`` numbers that ``partial`` makes of each task's batches.

    There are a few tasks for each core, so that what is shuffled is a small multiple of the
    array's size.  Chunks of the arrays are added as they stream in; the driver gets the sums.
    """
    def cut(batches):
        values = partial(batches)
        for at in range(0, length, _CHUNK):
            part = np.ascontiguousarray(values[at:at + _CHUNK], dtype)
            if part.any():
                yield pa.RecordBatch.from_pydict({"chunk": [at // _CHUNK],
                                                  "numbers": [part.tobytes()]})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, numbers in zip(batch["chunk"].to_pylist(), batch["numbers"]):
                part = np.frombuffer(numbers.as_buffer(), dtype)
                if chunk in sums:
                    sums[chunk] += part
                else:
                    sums[chunk] = part.copy()
        if sums:
            yield pa.RecordBatch.from_pydict({"chunk": list(sums),
                                              "numbers": [x.tobytes() for x in sums.values()]})

    schema = "chunk long, numbers binary"
    tasks = 4 * docs.sparkSession.sparkContext.defaultParallelism
    parts = docs.coalesce(tasks).mapInArrow(cut, schema)
    total = np.zeros(length, dtype)
    for row in parts.repartition("chunk").mapInArrow(add, schema).toLocalIterator():
        part = np.frombuffer(row["numbers"], dtype)
        total[row["chunk"] * _CHUNK:][:len(part)] = part
    return total
