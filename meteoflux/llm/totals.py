"""Running totals of arrays in Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, where `value` is computed once however often, or in whatever loop, it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_totals(numbers: Column) -> Column:
    """For each number of an array the sum of those before it. Blocks keep this near linear."""
    size, nothing = 256, F.array(F.lit(0).cast("long"))

    def sums_in_blocks(values: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.floor((F.size(values) - 1) / size).cast("int")),
            lambda b: F.aggregate(F.slice(values, b * size + 1, F.lit(size)), nothing,
                                  lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x)))

    def block_starts(blocks: Column) -> Column:
        return F.aggregate(blocks, nothing, lambda sums, block: F.array_append(
            sums, F.element_at(sums, -1) + F.element_at(block, -1)))

    def joined(blocks: Column, starts: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda block, b: F.transform(
            F.slice(block, F.lit(1), F.size(block) - 1), lambda x: x + F.get(starts, b))))

    totals = computed_once(computed_once(numbers, sums_in_blocks), lambda blocks: computed_once(
        block_starts(blocks), lambda starts: joined(blocks, starts)))
    return F.when(F.size(numbers) > 0, totals).otherwise(F.array().cast("array<bigint>"))
