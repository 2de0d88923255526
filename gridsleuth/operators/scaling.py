"""Population standardisation and simple imputers.

``Standardizer`` fits the mean and the population standard deviation (divide
by n) of several columns in one aggregate pass; a constant column maps to 0.
Nulls are ignored by the fit and stay null.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Standardizer:
    mean: dict = field(default_factory=dict)
    std: dict = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]):
        if not columns:
            return cls({}, {})
        aggs = []
        for c in columns:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        return cls({c: row[f"m_{c}"] for c in columns}, {c: row[f"s_{c}"] for c in columns})

    def scaled(self, c: str, col: Column | None = None) -> Column:
        x = F.col(c) if col is None else col
        m, s = self.mean.get(c), self.std.get(c)
        if m is None:
            return F.lit(None).cast("double")
        if not s:
            return F.when(x.isNotNull(), F.lit(0.0))
        return ((x - F.lit(m)) / F.lit(s)).cast("double")

    def transform(self, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
        cols = columns or list(self.mean)
        return df.withColumns({c: self.scaled(c) for c in cols})

    def to_state(self) -> dict:
        return {"mean": self.mean, "std": self.std}

    @classmethod
    def from_state(cls, s: dict):
        return cls(dict(s["mean"]), dict(s["std"]))


def fit_mode(df: DataFrame, column: str):
    """Most frequent non-null value; ties go to the smallest value."""
    row = (df.where(F.col(column).isNotNull()).groupBy(column).count()
           .orderBy(F.desc("count"), F.asc(column)).limit(1).collect())
    return row[0][0] if row else None
