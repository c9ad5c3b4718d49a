"""Record filters written as domains: AND/OR trees of field comparisons,
where a field may belong to a linked table (``seller.country_code``).

A domain is a comparison ``(field, op, value)`` or a list
``["&" | "|", domain, domain, ...]``.  Operators: ``=``, ``!=``, ``>``,
``>=``, ``<``, ``<=``, ``in``, ``not in``, ``like`` (contains, case
sensitive), ``ilike`` (contains, any case) and ``=ilike`` (equal, any case).
``%`` and ``_`` in values are literal text.  A comparison on a linked field
becomes a semi-join: the distinct ids of linked rows that pass it, joined
back on the link column, so the filter never multiplies rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Link:
    """A many-to-one link: ``column`` of the filtered table holds ids of ``table``."""

    column: str
    table: DataFrame
    id_col: str = "id"


def compare(col: Column, op: str, value) -> Column:
    if op == "=":
        return col == F.lit(value)
    if op == "!=":
        return ~col.eqNullSafe(F.lit(value))
    if op == ">":
        return col > F.lit(value)
    if op == ">=":
        return col >= F.lit(value)
    if op == "<":
        return col < F.lit(value)
    if op == "<=":
        return col <= F.lit(value)
    if op == "in":
        return col.isin(list(value))
    if op == "not in":
        return ~col.isin(list(value))
    if op == "like":
        return col.contains(F.lit(value))
    if op == "ilike":
        return F.lower(col).contains(F.lit(str(value).lower()))
    if op == "=ilike":
        return F.lower(col) == F.lit(str(value).lower())
    raise ValueError(f"unknown operator {op!r}")


def filter_records(df: DataFrame, domain, links: dict[str, Link] | None = None) -> DataFrame:
    """Rows of ``df`` that satisfy ``domain`` (see the module notes)."""
    links = links or {}
    hits: list[str] = []
    d = df

    def build(node) -> Column:
        nonlocal d
        if isinstance(node, tuple):
            field, op, value = node
            if "." not in field:
                return compare(F.col(field), op, value)
            name, sub = field.split(".", 1)
            link = links[name]
            ok = (link.table.where(compare(F.col(sub), op, value))
                  .select(F.col(link.id_col).alias(f"_lk{len(hits)}")).distinct())
            flag = f"_hit{len(hits)}"
            hits.append(flag)
            d = d.join(ok.withColumn(flag, F.lit(True)), d[link.column] == ok[f"_lk{len(hits) - 1}"],
                       "left").drop(f"_lk{len(hits) - 1}")
            return F.coalesce(F.col(flag), F.lit(False))
        head, *rest = node
        parts = [build(n) for n in rest]
        out = parts[0]
        for p in parts[1:]:
            out = (out & p) if head == "&" else (out | p)
        if head not in ("&", "|"):
            raise ValueError(f"unknown connective {head!r}")
        return out

    cond = build(domain)
    return d.where(cond).drop(*hits)
