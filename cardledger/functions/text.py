"""Helpers for ids, lists and labels stored as strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = "[+-]?[0-9]+"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return true if the entire string matches a regular expression, ignoring surrounding spaces."""
    return text.rlike(rf"\A *(?:{pattern}) *\z")


def integer_value(text: Column) -> Column:
    """Parse a string as a 64-bit integer, ignoring surrounding spaces and leading zeros. Return null if invalid."""
    return F.when(matches_pattern(text, INTEGER_PATTERN), text.try_cast("bigint"))


def split_list(text: Column, separator: str = ",") -> Column:
    """Split a delimited string into untrimmed items, dropping a single trailing empty item."""
    items = F.split(text, rf"\Q{separator}\E")
    return F.when(
        F.element_at(items, -1) == "", F.slice(items, 1, F.array_size(items) - 1)
    ).otherwise(items)


def integer_items(text: Column) -> Column:
    """Return the distinct integers in a comma-separated list, ignoring non-integer items."""
    return F.array_distinct(
        F.array_compact(F.transform(F.split(text, ","), integer_value))
    )


def prefix_before(text: Column, delimiter: str) -> Column:
    """Return the substring before the first `delimiter`, or the right-trimmed string if it has none."""
    return F.when(
        text.contains(delimiter), F.substring_index(text, delimiter, 1)
    ).otherwise(F.rtrim(text))


def join_true_labels(conditions: Mapping[str, Column]) -> Column:
    """Join the labels whose condition is true with commas, in order. Return an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )
