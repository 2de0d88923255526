"""Attribution summaries: mean absolute attribution per feature and each
source's share of the total."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .fusion import source_of_feature


def feature_importance(phi: DataFrame, feature: str = "feature", value: str = "phi") -> DataFrame:
    """``feature, importance``: mean of |phi| over every row (keys and classes) of the feature."""
    return phi.groupBy(feature).agg(F.avg(F.abs(value)).alias("importance"))


def source_contribution(importance: DataFrame, sources: list[str], block: int) -> DataFrame:
    """``source, mean_importance, share``: mean importance over each source's block and its
    percentage of the sum of the source means (shares sum to 100)."""
    per = importance.groupBy(source_of_feature("feature", block, sources).alias("source")).agg(
        F.avg("importance").alias("mean_importance"))
    total = per.agg(F.sum("mean_importance")).first()[0]
    share = F.lit(None).cast("double") if not total else F.col("mean_importance") * F.lit(100.0 / total)
    return per.select("source", "mean_importance", share.alias("share"))
