"""Column selector algebra resolved against a DataFrame schema on the driver.

Wide survey tables are addressed by *families* of columns that share a name
fragment (``SCH_ENR_BL_`` = Black enrolment, male and female). Selectors pick
columns by prefix, suffix, substring, regular expression or type, and combine
with ``&`` (both), ``|`` (either) and ``~`` (complement). Name matching ignores
case. The result keeps schema order within one selector and first-match order
across several; duplicates are dropped. Only the schema is read, never data.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StringType, StructType


def _fields(target: DataFrame | StructType) -> list:
    schema = target.schema if isinstance(target, DataFrame) else target
    return list(schema.fields)


class Selector:
    """A predicate over schema fields; ``resolve`` returns matching names in schema order."""

    def __init__(self, test: Callable[[str, DataType], bool], label: str):
        self._test = test
        self.label = label

    def matches(self, name: str, dtype: DataType) -> bool:
        return self._test(name, dtype)

    def resolve(self, target: DataFrame | StructType) -> list[str]:
        return [f.name for f in _fields(target) if self._test(f.name, f.dataType)]

    def __and__(self, other: Selector) -> Selector:
        return Selector(lambda n, t: self._test(n, t) and other._test(n, t), f"({self.label} & {other.label})")

    def __or__(self, other: Selector) -> Selector:
        return Selector(lambda n, t: self._test(n, t) or other._test(n, t), f"({self.label} | {other.label})")

    def __invert__(self) -> Selector:
        return Selector(lambda n, t: not self._test(n, t), f"~{self.label}")

    def __repr__(self) -> str:
        return f"Selector({self.label})"


def starts_with(*prefixes: str) -> Selector:
    low = [p.lower() for p in prefixes]
    return Selector(lambda n, t: any(n.lower().startswith(p) for p in low), f"starts_with{prefixes}")


def ends_with(*suffixes: str) -> Selector:
    low = [s.lower() for s in suffixes]
    return Selector(lambda n, t: any(n.lower().endswith(s) for s in low), f"ends_with{suffixes}")


def contains(*fragments: str) -> Selector:
    low = [s.lower() for s in fragments]
    return Selector(lambda n, t: any(s in n.lower() for s in low), f"contains{fragments}")


def matches(pattern: str) -> Selector:
    rx = re.compile(pattern, re.IGNORECASE)
    return Selector(lambda n, t: rx.search(n) is not None, f"matches({pattern!r})")


def named(*names: str) -> Selector:
    wanted = set(names)
    return Selector(lambda n, t: n in wanted, f"named{names}")


def numeric() -> Selector:
    return Selector(lambda n, t: isinstance(t, NumericType), "numeric")


def text() -> Selector:
    return Selector(lambda n, t: isinstance(t, StringType), "text")


def everything() -> Selector:
    return Selector(lambda n, t: True, "everything")


def resolve(target: DataFrame | StructType, *selectors: Selector | str) -> list[str]:
    """Names picked by the selectors in first-match order, without duplicates."""
    out: list[str] = []
    seen: set[str] = set()
    fields = _fields(target)
    for sel in selectors:
        names = [sel] if isinstance(sel, str) else sel.resolve(StructType(fields))
        for n in names:
            if n not in seen:
                seen.add(n)
                out.append(n)
    return out


def family_columns(target: DataFrame | StructType, fragment: str) -> list[str]:
    """Columns whose name contains ``fragment``, ignoring case, in schema order."""
    return contains(fragment).resolve(target)


def family_sum_sql(target: DataFrame | StructType, *fragments: str) -> str:
    """SQL text for the row-wise sum over the union of the families; NULL when any member is NULL.

    An empty family is almost always a typo in the fragment, so it raises.
    """
    cols = resolve(target, *[contains(f) for f in fragments])
    if not cols:
        raise ValueError(f"no column matches any of {fragments}")
    return "(" + " + ".join("CAST(`" + c.replace("`", "``") + "` AS DOUBLE)" for c in cols) + ")"
