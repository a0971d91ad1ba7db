"""Array column expressions that remain efficient when a single document produces a very long array."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    length,
    lit,
    size,
    substring,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it for every element of an array."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of `values` in O(log n) passes. `combine` must be associative."""

    def scan_pass(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        strides = F.filter(
            lit([1 << bit for bit in range(31)]), lambda stride: stride < size(array)
        )
        return aggregate(strides, array, scan_pass)

    return let(values, scan)


def slices_outside_spans(data: Column, spans: Column, unit: int = 1) -> Column:
    """Return the slices of binary `data` not covered by the sorted `spans`, whose offsets are in units of `unit` bytes."""

    def slice_gaps(bound_data: Column, bound_spans: Column) -> Column:
        starts = concat(
            F.array(lit(0)), transform(bound_spans, lambda span: span["end"] * unit)
        )
        ends = concat(
            transform(bound_spans, lambda span: span["start"] * unit),
            F.array(length(bound_data)),
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(bound_data, start + 1, end - start),
        )

    return let(
        data,
        lambda bound_data: let(
            spans, lambda bound_spans: slice_gaps(bound_data, bound_spans)
        ),
    )
