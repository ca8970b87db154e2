"""Helpers for building Spark SQL expressions that run in linear time over long arrays."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.common.batches import with_struct_fields

_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for use in ``body``. Spark would otherwise re-evaluate it inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields_once(df: DataFrame, struct: Column) -> DataFrame:
    """Expand ``struct`` into columns, using a generator so downstream filters and projections cannot inline it."""
    return with_struct_fields(df, F.explode_outer(F.array(struct)))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan of non-null integers, starting from zero: element ``i`` combines the first ``i`` values.

    The scan runs in blocks because appending to an array copies it. Bind ``values`` with :func:`let` first.
    """

    def scan(elements: Column, initial: Column) -> Column:
        def accumulate(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.aggregate(elements, F.array(initial).cast("array<int>"), accumulate)

    def get_block(offset: Column) -> Column:
        placeholders = F.array_repeat(
            F.lit(0), F.least(F.size(values) - offset, F.lit(_SCAN_BLOCK_SIZE))
        )
        return F.transform(placeholders, lambda _, index: values[offset + index])

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks,
            lambda block: F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        return let(
            scan(totals, F.lit(0)),
            lambda prefixes: F.flatten(
                F.transform(
                    blocks,
                    lambda block, index: F.slice(
                        scan(block, prefixes[index]), 1, _SCAN_BLOCK_SIZE
                    ),
                )
            ),
        )

    return let(
        F.transform(
            F.sequence(F.lit(0), F.size(values), F.lit(_SCAN_BLOCK_SIZE)), get_block
        ),
        scan_blocks,
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide with the denominator clamped to at least 1, so that ``0 / 0`` returns zero."""
    return numerator / F.greatest(denominator, F.lit(1))
