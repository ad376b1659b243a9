"""Data-quality checks: key constraints as Spark jobs.

Constraints a relational schema would enforce on insert are checked after
the fact, one aggregate or anti join per rule, and reported as violation
counts rather than raised, so a whole model can be validated in one pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One constraint: ``primary_key``, ``not_null`` or ``foreign_key``."""

    table: str
    kind: str
    columns: tuple[str, ...]
    ref_table: str | None = None
    ref_columns: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        cols = ",".join(self.columns)
        if self.kind == "foreign_key":
            return f"{self.table}.{cols} -> {self.ref_table}.{','.join(self.ref_columns)}"
        return f"{self.table}.{cols} {self.kind}"


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.col(cols[0]).isNull()
    for c in cols[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def _violations(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    df = tables[rule.table]
    cols = list(rule.columns)
    if rule.kind == "primary_key":
        dup = df.groupBy(*cols).count().filter((F.col("count") > 1) | _any_null(cols))
        return dup.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations"))
    if rule.kind == "not_null":
        return df.agg(F.count_if(_any_null(cols)).alias("violations"))
    if rule.kind == "foreign_key":
        ref = tables[rule.ref_table].select(*[F.col(r).alias(f"__ref_{i}") for i, r in enumerate(rule.ref_columns)]).distinct()
        present = df.dropna(how="any", subset=cols)
        cond = [F.col(c) == F.col(f"__ref_{i}") for i, c in enumerate(cols)]
        return present.join(ref, cond, "left_anti").agg(F.count(F.lit(1)).alias("violations"))
    raise ValueError(rule.kind)


def check_constraints(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``table_name``, ``constraint``, ``kind`` and ``violations``."""
    out = None
    for rule in rules:
        one = _violations(tables, rule).select(
            F.lit(rule.table).alias("table_name"),
            F.lit(rule.name).alias("constraint"),
            F.lit(rule.kind).alias("kind"),
            "violations",
        )
        out = one if out is None else out.unionByName(one)
    return out
