"""Run Python over whole texts, one Arrow batch at a time.

Texts stay in the partitions they were read in; a task sees one bounded batch
at a time, so a lost executor costs only the partitions it was working on.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows and bytes that one batch of texts holds in a Python worker.
BATCH_ROWS = 2000
BATCH_BYTES = 32 << 20

ARROW_TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
    "array<struct<kind:string,start:int,end:int,value_start:int>>": pa.list_(pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32())])),
}

Columns = Sequence[Sequence]


def bound_batches(df: DataFrame) -> None:
    """Keep batches of texts small, whatever the length of the texts."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def free_spans(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Those ``(start, end)`` spans that overlap none of the taken ones."""
    taken = sorted(taken)
    starts, reach = [start for start, _ in taken], list(accumulate((end for _, end in taken), max))
    return [(start, end) for start, end in spans if not (before := bisect_left(starts, end)) or reach[before - 1] <= start]


def map_texts(docs: DataFrame, start: Callable[[], Callable[[list[str]], Columns]],
              added: Sequence[tuple[str, str]], keep: Sequence[str] = ("doc_id",),
              text: str = "text") -> DataFrame:
    """``keep`` columns of ``docs`` and the ``added`` (name, type) columns.

    ``start()`` runs once per task and returns the function that turns a list
    of texts (null: empty) into one sequence of values per added column.
    """
    bound_batches(docs)
    names = [*keep, *(name for name, _ in added)]
    types = [ARROW_TYPES[kind] for _, kind in added]
    kinds = dict(docs.dtypes)
    at = keep.index(text) if text in keep else len(keep)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*((k, kinds[k]) for k in keep), *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            if batch.num_rows:
                values = work(batch.column(at).fill_null("").to_pylist())
                arrays = [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *arrays], names=names)

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)
