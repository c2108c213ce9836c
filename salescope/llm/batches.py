"""Running a function on the whole texts of a table, a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Rows handled at a time, so that what is made of long texts stays small.
ROWS = 256


def map_texts(
    docs: DataFrame, text: str, run: Callable[[list[str | None]], list[pa.Array]], columns: str, keep_text: bool = True
) -> DataFrame:
    """``docs`` with further columns that ``run`` computes from lists of texts.

    ``columns`` names them with their types; columns of ``docs`` with the same
    names are replaced. Rows stay in their partitions. Without ``keep_text``
    the text column isn't sent back.
    """
    new = StructType.fromDDL(columns)
    added = new.names
    source = docs.drop(*added)
    at = source.columns.index(text)
    kept = [i for i in range(len(source.columns)) if keep_text or i != at]
    schema = StructType([*(source.schema[i] for i in kept), *new])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in parts:
            for start in range(0, whole.num_rows, ROWS):
                part = whole.slice(start, ROWS)
                found = run(part.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), *found], schema.names)

    return source.mapInArrow(batches, schema)
