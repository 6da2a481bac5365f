"""Array expression helpers built on Spark's higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of an integer array with a leading 0: element ``i`` combines ``values[:i]``.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def append_total(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

    def scan(bound_values: Column) -> Column:
        def scan_block(acc: Column, start: Column) -> Column:
            block_totals = F.aggregate(
                F.slice(bound_values, start + 1, _SCAN_BLOCK_SIZE),
                F.array(F.element_at(acc, -1)),
                append_total,
            )
            return F.concat(acc, F.slice(block_totals, 2, _SCAN_BLOCK_SIZE))

        return F.aggregate(
            F.sequence(F.lit(0), F.size(bound_values), F.lit(_SCAN_BLOCK_SIZE)),
            F.array(F.lit(0)),
            scan_block,
        )

    return let(values, scan)
