"""Helpers shared by the text operators: bounded slices of Arrow batches and word rules."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text that one step of a vectorised operator handles at a time; a longer single text is a step of its own.
STEP_BYTES = 4 << 20


def steps(batches: Iterator[pa.RecordBatch], text: str, size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts hold about ``size`` bytes together."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start, held = 0, 0
        for i, n in enumerate(lengths):
            if held and held + n > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if start < len(lengths):
            yield batch.slice(start)


def texts_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes; NULL is the empty text."""
    return [b"" if t is None else t for t in batch.column(column).cast(pa.large_binary()).to_pylist()]


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow form of a column list such as ``doc_id bigint, text string``; needs a running session."""
    return to_arrow_schema(StructType.fromDDL(columns))


def map_texts(df: DataFrame, text: str, rows: Callable[[pa.RecordBatch], dict], schema: str, size: int = STEP_BYTES) -> DataFrame:
    """Apply ``rows`` to runs of rows with about ``size`` bytes of text; it returns the output columns by name."""
    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches, text, size):
            out = rows(part)
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], type=f.type) for f in target], schema=target)

    return df.mapInArrow(run, schema)
