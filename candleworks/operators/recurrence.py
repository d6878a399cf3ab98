"""Recurrences that no window function expresses, such as moving average costs and exponential weights.

Each row is given as a small state, and an associative `combine` merges an earlier state with a later one. That
allows a parallel prefix scan (Hillis and Steele, 1986): within slices first, then across the slices' last states.
Tasks hold one Arrow batch at a time, whatever the size of a key.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.scratch import materialize

# Takes and returns the fields of a state in order. It may use only arithmetic, for it runs on arrays and on columns.
Combine = Callable[[Sequence[Any], Sequence[Any]], Sequence[Any]]


def with_recurrence(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Column,
    combine: Combine,
    **state: Column,
) -> DataFrame:
    """Add the state's fields as doubles, combined over the key's rows up to and including this one.

    Keys and states must not be null.
    """
    fields = list(state)
    sliced = rows.withColumns(
        {
            "_slice": slices,
            **{name: value.cast("double") for name, value in state.items()},
        }
    )
    within = materialize(_scan(sliced, [*keys, "_slice"], order, fields, combine))
    across = _scan(
        within.filter("_last").select(*keys, "_slice", *fields),
        keys,
        ["_slice"],
        fields,
        combine,
    )
    carried = F.lag(F.struct(*fields)).over(Window.partitionBy(*keys).orderBy("_slice"))
    seeds = across.select(*keys, "_slice", carried.alias("_seed")).filter(
        "_seed IS NOT NULL"
    )
    merged = combine(
        [F.col(f"_seed.{name}") for name in fields], [F.col(name) for name in fields]
    )
    return (
        within.join(seeds, [*keys, "_slice"], "left")
        .withColumns(
            {
                name: F.nvl2("_seed", value, name)
                for name, value in zip(fields, merged, strict=True)
            }
        )
        .drop("_slice", "_last", "_seed")
    )


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    combine: Combine,
) -> DataFrame:
    """Combine states along each key's rows; `_last` marks a key's final row."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unfinished = np.empty((len(fields), 0))
        for batch in filter(len, batches):
            lead_in = unfinished.shape[1]
            states = np.hstack(
                [unfinished, [batch[name].to_numpy() for name in fields]]
            )
            last = np.concatenate(
                [np.zeros(lead_in, bool), batch["_last"].to_numpy(zero_copy_only=False)]
            )
            _segmented_scan(states, last, combine)
            unfinished = states[:, :0] if last[-1] else states[:, -1:]
            scanned = dict(zip(fields, states[:, lead_in:], strict=True))
            yield pa.record_batch(
                [scanned.get(name, batch[name]) for name in batch.schema.names],
                batch.schema,
            )

    is_last = F.lead(F.lit(False), 1, True).over(
        Window.partitionBy(*keys).orderBy(*order)
    )
    marked = rows.withColumn("_last", is_last).sortWithinPartitions(*keys, *order)
    return marked.mapInArrow(scan_partition, marked.schema)


def _segmented_scan(states: np.ndarray, last: np.ndarray, combine: Combine) -> None:
    """Scan in place, starting afresh after every row marked in `last`. Each pass doubles the rows a state covers."""
    place = np.arange(len(last))
    run_start = np.maximum.accumulate(np.where(np.roll(last, 1), place, 0))
    reach = 1
    while (later := place[place - reach >= run_start]).size:
        states[:, later] = combine(states[:, later - reach], states[:, later])
        reach *= 2
