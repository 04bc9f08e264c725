"""Adding computed columns to a table of texts, one bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loanbook.llm.words import pieces

#: Takes some rows and returns one array per added column.
Reader = Callable[[pa.RecordBatch], list]


def with_text_columns(docs: DataFrame, text_col: str, schema: str, start: Callable[[], Reader],
                      slice_bytes: int = 1 << 20) -> DataFrame:
    """``docs`` with the columns of ``schema`` computed from whole texts.

    ``start`` runs once per task and returns the function that reads slices of rows with
    about ``slice_bytes`` of text. Of two columns of one name the computed one stays."""
    added = T._parse_datatype_string(schema)
    names = [c for c in docs.columns if c not in added.fieldNames()]
    result = T.StructType([f for f in docs.schema.fields if f.name in names] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = start()
        for batch in batches:
            for part in pieces(batch.column(text_col), slice_bytes):
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(c) for c in names] + read(rows), names + added.fieldNames())

    return docs.mapInArrow(run, result)
