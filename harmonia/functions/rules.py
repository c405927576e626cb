"""Generic rule builders shared by the recoders and normalisers.

Rules are data: a list of ``(label, inputs)`` pairs or ``(label, predicate)``
pairs that become one ``CASE WHEN`` expression.  The first matching rule
wins, as in SQL.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KEEP = object()
"""Marker for ``otherwise``: return the input value unchanged."""


def _finish(expr, c: Column, otherwise) -> Column:
    if otherwise is KEEP:
        return expr.otherwise(c)
    if otherwise is None:
        return expr
    if isinstance(otherwise, Column):
        return expr.otherwise(otherwise)
    return expr.otherwise(F.lit(otherwise))


def one_of(c: Column, values) -> Column:
    """``c IN (values)`` with the values passed as one array literal (a single call to build)."""
    return F.array_contains(F.lit(list(values)), c)


def recode(c: Column, table: Sequence[tuple[str | None, Iterable[str]]], otherwise=None) -> Column:
    """Exact, case-sensitive lookup: ``label`` for any value in ``inputs``.

    ``otherwise`` is a literal, a Column, ``KEEP`` (pass the value through)
    or ``None`` (NULL).  A NULL input never matches an input list.
    """
    expr = None
    for label, inputs in table:
        cond = one_of(c, inputs)
        value = F.lit(label).cast("string")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return _finish(expr, c, otherwise)


def classify(c: Column, rules: Sequence[tuple[str | None, Column]], otherwise=None) -> Column:
    """Ordered classifier over arbitrary predicates; the first true rule wins."""
    expr = None
    for label, cond in rules:
        value = F.lit(label).cast("string")
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return _finish(expr, c, otherwise)


def contains_any(c: Column, needles: Iterable[str]) -> Column:
    """Case-sensitive substring test against several needles."""
    cond = None
    for needle in needles:
        one = c.contains(needle)
        cond = one if cond is None else (cond | one)
    return cond


def starts_with_any(c: Column, prefixes: Iterable[str]) -> Column:
    """Case-sensitive prefix test against several prefixes."""
    cond = None
    for prefix in prefixes:
        one = c.startswith(prefix)
        cond = one if cond is None else (cond | one)
    return cond


def join_answers(values: Sequence[Column], sep: str = ", ") -> Column:
    """Join ticked checkbox answers in order, skipping NULL and empty text.

    No ticked answer gives the empty string, as a multi-select with nothing
    chosen does in the yearly tables.
    """
    arr = F.array(*[v.cast("string") for v in values])
    return join_answer_array(arr, sep)


def join_answer_array(arr: Column, sep: str = ", ") -> Column:
    """Array form of :func:`join_answers`."""
    kept = F.filter(arr, lambda x: x.isNotNull() & (x != F.lit("")))
    return F.array_join(kept, sep)


def first_choice(c: Column, sep: str = ";") -> Column:
    """First item of a delimited multi-select answer (the whole value if no delimiter)."""
    return F.substring_index(c, sep, 1)
