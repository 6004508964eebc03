"""Task-local key counting and per-text aggregation of lookup table values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jamcast.llm.kernels.ragged import (
    to_list_array,
    to_struct_array,
    list_offsets,
    reduce_lists,
)

MAX_BUFFERED_KEYS = 1_000_000


class KeyCounter:
    """Pre-aggregates key counts within a task, flushing them to bound memory use."""

    def __init__(self) -> None:
        self.parts: list[pa.StructArray] = []

    def add(self, keys: pa.Array) -> Iterator[pa.StructArray]:
        """Count ``keys``, and flush the partial counts if too many distinct keys are buffered."""
        self.parts.append(pc.value_counts(keys))
        if sum(map(len, self.parts)) > MAX_BUFFERED_KEYS:
            self.parts = [_merge_counts(self.parts)]
            if len(self.parts[0]) > MAX_BUFFERED_KEYS // 2:
                yield self.parts.pop()

    def rest(self) -> Iterator[pa.StructArray]:
        """Yield the ``values`` and ``counts`` that have not been flushed yet."""
        if self.parts:
            yield _merge_counts(self.parts)


def lookup_totals(keys: pa.ListArray, lookup: pa.RecordBatch) -> pa.StructArray:
    """Return ``n_keys``, the ``total`` of matched values and the ``missing`` keys for each list."""
    offsets = list_offsets(keys)
    indices = pc.index_in(keys.values, lookup["key"]).fill_null(-1).to_numpy()
    missing = np.flatnonzero(indices < 0)
    return to_struct_array(
        n_keys=np.diff(offsets),
        total=reduce_lists(
            np.add, np.append(lookup["value"].to_numpy(), 0.0)[indices], offsets
        ),
        missing=to_list_array(
            keys.values.take(missing), np.searchsorted(missing, offsets)
        ),
    )


def _merge_counts(partial_counts: Iterable[pa.StructArray]) -> pa.StructArray:
    combined = pa.concat_arrays(partial_counts)
    encoded = combined.field("values").dictionary_encode()
    counts = np.bincount(
        encoded.indices.to_numpy(), combined.field("counts").to_numpy()
    )
    return to_struct_array(values=encoded.dictionary, counts=counts.astype(np.int64))
