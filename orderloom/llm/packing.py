"""Pack documents into training sequences in a single pass with bounded memory.

Each task assigns document chunks to a fixed number of open windows using best-fit bin packing. When a chunk fits in
none, the fullest window is emitted. Windows still open at the end are merged across tasks based on their sizes.
"""

from bisect import bisect_right, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import batched, count
from operator import attrgetter

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderloom.llm.texts import iter_batch_rows, to_utf8_bytes
from orderloom.llm.tokens import ID_BYTES, build_token_encoder
from orderloom.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, is_open boolean"
_PARTITION_SHIFT = 32
_PARTITIONS_PER_MERGE = 256
_PIECES_PER_BATCH = 1024
_FILL_KEY = attrgetter("fill")


@dataclass
class Window:
    """A training sequence being packed, holding ``(item, offset)`` pairs."""

    number: int
    fill: int = 0
    items: list[tuple[object, int]] = field(default_factory=list)


class BestFitPacker:
    """Online best-fit bin packing with at most ``max_open`` windows in memory."""

    def __init__(self, capacity: int, max_open: int):
        self._capacity = capacity
        self._max_open = max_open
        self._numbers = count()
        self.open: list[Window] = []

    def place(self, item: object, size: int) -> list[Window]:
        """Add an item to the best-fitting window and return any closed windows. ``size`` must not exceed capacity."""
        num_fitting = bisect_right(self.open, self._capacity - size, key=_FILL_KEY)
        window = (
            self.open.pop(num_fitting - 1)
            if num_fitting
            else Window(next(self._numbers))
        )
        window.items.append((item, window.fill))
        window.fill += size
        insort(self.open, window, key=_FILL_KEY)
        must_close = len(self.open) > self._max_open or window.fill == self._capacity
        return [self.open.pop()] if must_close else []


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = 4096,
    open_windows: int = 64,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and pack into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split. Returns one row per chunk: ``doc_id``, ``start`` and
    ``length`` within the document, token ``ids`` as little-endian 32-bit integers, ``doc_tokens``, ``sequence_id`` and
    the ``offset`` in that sequence. Sequence ids are unique but not consecutive, and depend on the partitioning.

    Null or empty text produces only the EOS token. Every row is packed, including duplicates and rows with a null id.
    Best-fit ties go to the most recently updated window.
    Other input columns are ignored. Empty input returns an empty DataFrame.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("Packing needs a capacity and an open window.")
    encode = build_token_encoder(docs.sparkSession, tokenizer_path)
    eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")
    schema = to_arrow_type(StructType.fromDDL(_PIECE_SCHEMA))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _pack_partition(
            batches, lambda text: encode(text) + eos_bytes, capacity, open_windows
        )
        for rows in batched(chunks, _PIECES_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, schema))

    chunks = materialize(
        docs.select(
            F.col("doc_id").cast("long"), to_utf8_bytes().alias("text")
        ).mapInArrow(pack_batches, _PIECE_SCHEMA)
    )
    open_chunks = chunks.where("is_open")
    window_sizes = open_chunks.groupBy("sequence_id").agg(F.sum("length").alias("fill"))
    # Each merge group is bounded: a fixed number of partitions, with at most open_windows rows from each.
    merge_group = F.floor(
        F.shiftright("sequence_id", _PARTITION_SHIFT) / _PARTITIONS_PER_MERGE
    )
    merge_plan = window_sizes.groupBy(merge_group).applyInPandas(
        lambda windows: _merge_leftovers(windows, capacity),
        "sequence_id long, merged_id long, shift long",
    )
    merged = open_chunks.join(merge_plan, "sequence_id").withColumns(
        {"sequence_id": F.col("merged_id"), "offset": F.col("offset") + F.col("shift")}
    )
    return (
        chunks.where(~F.col("is_open"))
        .unionByName(merged.select(chunks.columns))
        .drop("is_open")
    )


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[bytes], bytes],
    capacity: int,
    open_windows: int,
) -> Iterator[tuple]:
    base_sequence_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
    packer = BestFitPacker(capacity, open_windows)

    def emit_rows(windows: list[Window], is_open: bool) -> Iterator[tuple]:
        for window in windows:
            yield from (
                (*chunk, base_sequence_id + window.number, offset, is_open)
                for chunk, offset in window.items
            )

    for batch in batches:
        for doc_id, text in iter_batch_rows(batch):
            ids = encode(text)
            num_tokens = len(ids) // ID_BYTES
            for start in range(0, num_tokens, capacity):
                length = min(capacity, num_tokens - start)
                chunk = (
                    doc_id,
                    start,
                    length,
                    ids[start * ID_BYTES : (start + length) * ID_BYTES],
                    num_tokens,
                )
                yield from emit_rows(packer.place(chunk, length), is_open=False)
    yield from emit_rows(packer.open, is_open=True)


def _merge_leftovers(window_sizes: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Merge partially filled windows using best-fit decreasing. A merged window keeps the id of its first member."""
    packer = BestFitPacker(capacity, len(window_sizes))
    sorted_sizes = window_sizes.sort_values(["fill", "sequence_id"], ascending=False)
    closed = [
        window
        for item in zip(sorted_sizes["sequence_id"], sorted_sizes["fill"])
        for window in packer.place(*item)
    ]
    merge_plan = [
        (sequence_id, window.items[0][0], shift)
        for window in closed + packer.open
        for sequence_id, shift in window.items
    ]
    return pd.DataFrame(merge_plan, columns=["sequence_id", "merged_id", "shift"])
