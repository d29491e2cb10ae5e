"""Drilldown filters. None of them matches a null facet value."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


class Filter(Protocol):
    """A single drilldown step. Implement this protocol to define a custom filter."""

    @property
    def field(self) -> str:
        """The facet that the filter is displayed under."""

    def condition(self) -> Column:
        """Return the filter predicate."""

    def describe(self, get_label: Callable[[str], str]) -> str:
        """Return a human-readable description, using ``get_label`` to map codes to display labels."""


@dataclass(frozen=True)
class Equals:
    """Exact match on a single value, which may be a known code or free text."""

    field: str
    value: str | int

    def condition(self) -> Column:
        return col(self.field) == self.value

    def describe(self, get_label: Callable[[str], str]) -> str:
        return get_label(str(self.value))


@dataclass(frozen=True)
class AnyOf:
    """Match on any of several values."""

    field: str
    values: Sequence[str | int]

    def __post_init__(self):
        if isinstance(self.values, str) or not self.values:
            raise ValueError(f"give a list of at least one value for {self.field}")

    def condition(self) -> Column:
        return col(self.field).isin(*self.values)

    def describe(self, get_label: Callable[[str], str]) -> str:
        return " or ".join(get_label(str(value)) for value in self.values)


@dataclass(frozen=True)
class Between:
    """Match on an inclusive range, such as an age range. One bound may be omitted, and reversed bounds are swapped."""

    field: str
    low: int | None = None
    high: int | None = None

    def __post_init__(self):
        if self.low is None and self.high is None:
            raise ValueError(
                f"give a lower bound, an upper bound or both for {self.field}"
            )

    def condition(self) -> Column:
        if self.low is None:
            return col(self.field) <= self.high
        if self.high is None:
            return col(self.field) >= self.low
        return col(self.field).between(*sorted((self.low, self.high)))

    def describe(self, get_label: Callable[[str], str]) -> str:
        if self.low is None:
            return f"at most {self.high}"
        if self.high is None:
            return f"at least {self.low}"
        return f"from {min(self.low, self.high)} to {max(self.low, self.high)}"


def combine_filters(filters: Sequence[Filter]) -> Column:
    """Combine the filter predicates with AND. An empty sequence matches all rows."""
    return reduce(and_, (f.condition() for f in filters), lit(True))
