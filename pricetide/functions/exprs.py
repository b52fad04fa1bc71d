"""Small building blocks for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Merging projections may copy a column's expression into every place that
    uses it, including the inside of a lambda where it would then be rebuilt
    per array element. Binding the value through a one-element ``transform``
    keeps it a single evaluation, however often ``body`` refers to it.
    """
    return F.get(F.transform(F.array(value), body), 0)


def stripped(text: Column) -> Column:
    """The text without outer white space, tabs and line ends included."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def shifted_pairs(arr: Column, body: Callable[[Column, Column], Column]) -> Column:
    """``body(element, next element or null)`` for every element of ``arr``."""
    return F.transform(arr, lambda e, i: body(e, F.get(arr, i + 1)))


def with_computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name``, computed once per row.

    Filters on a plain derived column are pushed below it, together with a copy of its expression for every
    place they use it. They stay above the column of a generator, so costly values are unpacked from an array of one.
    """
    return df.select(*[c for c in df.columns if c != name], F.explode(F.array(value)).alias(name))
