"""Array helpers that avoid higher-order functions, which prevent whole-stage code generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_no_nulls(values: Column) -> Column:
    """Return whether an array has no null elements, relying on nulls sorting first."""
    return (F.array_size(values) == 0) | F.get(F.sort_array(values), 0).isNotNull()


def count_nulls(values: Column) -> Column:
    """Count null elements, relying on nulls sorting before the minimum value."""
    min_position = F.array_position(F.sort_array(values), F.array_min(values))
    return F.coalesce(min_position - 1, F.array_size(values))


def count_equal(values: Column, value: Column | int) -> Column:
    """Count the elements equal to ``value``."""
    return F.array_size(values) - F.array_size(F.array_remove(values, value))


def count_before_null(values: Column) -> Column:
    """Count the elements before the first null, or all elements if there are no nulls."""
    # Wrap elements in structs: nulls never compare equal, but structs with null fields do.
    typed_null = F.get(values, -1)
    structs = F.arrays_zip(F.array_append(values, typed_null).alias("value"))
    return (F.array_position(structs, F.struct(typed_null.alias("value"))) - 1).cast(
        "int"
    )
