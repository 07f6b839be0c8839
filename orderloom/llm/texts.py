"""Helpers for splitting text into words and applying Python functions to text columns via Arrow."""

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Words are delimited by ASCII whitespace, matching bytes.split().
WORD = r"[^\x20\x09-\x0D]+"

_ROWS_PER_SLICE = 256


class Words:
    """The words of a UTF-8 text, joined by single spaces so that any n-gram is a contiguous slice."""

    def __init__(self, text: bytes):
        self._joined = b" ".join(text.split())
        space_offsets = np.flatnonzero(
            np.frombuffer(self._joined, np.uint8) == ord(" ")
        )
        self._starts = np.concatenate(([0], space_offsets + 1, [len(self._joined) + 1]))
        self.count = len(space_offsets) + 1 if self._joined else 0

    def runs(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> Iterator[bytes]:
        """Return the n-grams of ``lengths`` words that begin at the word positions ``start_indices``."""
        slices = map(
            slice,
            self._starts[start_indices].tolist(),
            (self._starts[start_indices + lengths] - 1).tolist(),
        )
        return map(self._joined.__getitem__, slices)


def to_utf8_bytes(text: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty. Invalid UTF-8 passes through unchanged."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def word_count(text: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_key() -> Column:
    """Build a null-safe join key from the document id and a hash of the text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def iter_batch_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield the rows of a batch as tuples, converting one slice at a time to limit Python memory use."""
    for start in range(0, batch.num_rows, _ROWS_PER_SLICE):
        yield from zip(
            *(
                column.to_pylist()
                for column in batch.slice(start, _ROWS_PER_SLICE).columns
            )
        )


def map_rows_in_arrow(
    df: DataFrame, func: Callable[..., tuple], schema: str, *input_cols: Column
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols`` in an Arrow UDF and add the results as the columns in ``schema``."""
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_SLICE):
                columns = (
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_SLICE).flatten()
                )
                yield pa.array(list(map(func, *columns)), arrow_type)

    # The UDF is deterministic, but marking it nondeterministic stops Spark re-evaluating it for filters on its output.
    udf = F.arrow_udf(map_batches, output_schema).asNondeterministic()
    result_col = temp_column_name("result")
    input_struct = F.struct(
        *(input_col.alias(f"_{index}") for index, input_col in enumerate(input_cols))
    )
    result_df = df.withColumn(result_col, udf(input_struct))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)
