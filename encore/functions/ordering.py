"""Sort keys that can be compared as one struct.

``min(struct(...))`` picks the first row of a group under a chosen order in a
plain aggregate, which Spark combines map-side before the shuffle. That keeps a
key holding a large share of the rows from landing whole in one task, which a
window over the key would do.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One sort term: ascending or descending, NULLs first or last."""

    column: str
    ascending: bool = True
    nulls_last: bool = True


def asc(c: str) -> Order:
    return Order(c, True, True)


def desc(c: str) -> Order:
    return Order(c, False, True)


def asc_nulls_first(c: str) -> Order:
    return Order(c, True, False)


def as_orders(terms) -> list:
    return [t if isinstance(t, Order) else asc(t) for t in terms]


def sort_key_fields(terms) -> list:
    """Struct fields whose ascending comparison realises ``terms``.

    Each term becomes a NULL flag followed by the value. Descending terms are
    supported for numeric columns only (the value is negated).
    """
    fields = []
    for i, t in enumerate(as_orders(terms)):
        c = F.col(t.column)
        flag = c.isNull() if t.nulls_last else c.isNotNull()
        value = c if t.ascending else -c
        fields.append(flag.alias(f"_n{i}"))
        fields.append(value.alias(f"_v{i}"))
    return fields


def first_by(terms, payload) -> Column:
    """Aggregate: a struct of the payload columns of the row sorting first under ``terms``.

    The payload itself breaks remaining ties, so the survivor is repeatable.
    """
    key = F.struct(*sort_key_fields(terms))
    row = F.struct(*[F.col(c) for c in payload])
    return F.min(F.struct(key.alias("k"), row.alias("p"))).getField("p")
