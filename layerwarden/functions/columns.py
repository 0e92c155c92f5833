"""Naming, combining and comparing columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from operator import and_, or_
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

Item = TypeVar("Item")


def quote_identifier(name: str) -> str:
    """``name`` as a SQL identifier, whatever dots, spaces or backticks it holds."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """The column with exactly this name."""
    return F.col(quote_identifier(name))


def cols(names: Iterable[str]) -> list[Column]:
    return [col(name) for name in names]


def tree_reduce(combine: Callable[[Item, Item], Item], items: Sequence[Item]) -> Item:
    """Reduce as a balanced tree. A chain of hundreds of nodes is very slow to analyse."""
    if len(items) == 1:
        return items[0]
    middle = len(items) // 2
    return combine(
        tree_reduce(combine, items[:middle]), tree_reduce(combine, items[middle:])
    )


def any_of(conditions: Iterable[Column]) -> Column:
    return tree_reduce(or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    return tree_reduce(and_, list(conditions) or [F.lit(True)])


def any_null(names: Iterable[str]) -> Column:
    return any_of(column.isNull() for column in cols(names))


def any_field_differs(left: Column, right: Column, fields: Iterable[str]) -> Column:
    """Whether two structs differ in any of ``fields``. Null equals null and nothing else."""
    return any_of(~left[name].eqNullSafe(right[name]) for name in fields)


def first_matching_label(cases: Mapping[str, Column]) -> Column:
    """The label of the first true condition, or null. Chain ``otherwise`` for another default."""
    (label, condition), *rest = cases.items()
    result = F.when(condition, label)
    for label, condition in rest:
        result = result.when(condition, label)
    return result


def count_by_class(
    label: Column, classes: Mapping[str, str], weight: Column | None = None
) -> list[Column]:
    """Aggregates that count the rows of each class; ``classes`` maps labels to column names."""
    if weight is None:
        return [
            F.count_if(label == value).alias(name) for value, name in classes.items()
        ]
    return [
        sum_where(label == value, weight).alias(name) for value, name in classes.items()
    ]


def sum_where(condition: Column, amount: Column) -> Column:
    """The sum of ``amount`` over the rows that meet ``condition``; 0 when there are none."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))
