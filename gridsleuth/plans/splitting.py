"""Reproducible splits of the labelled supply points: 60/40 holdout,
train/validation/test, and four stratified folds of the training part."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.splits import stratified_holdout, stratified_kfold, train_val_test
from .profile import labels_of

SEED = 42


def holdout(spark: SparkSession, data_dir: str, seed: int = SEED, test_share=0.4) -> DataFrame:
    """``supply_key, cluster, split`` ('train' or 'test'), stratified, seeded."""
    return stratified_holdout(labels_of(spark, data_dir), seed, test_share)


def three_way(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """``supply_key, cluster, split`` ('train', 'val', 'test'): 60 / 26.8 / 13.2."""
    return train_val_test(labels_of(spark, data_dir), seed)


def folds(spark: SparkSession, data_dir: str, k: int = 4, seed: int = SEED) -> DataFrame:
    """``supply_key, cluster, fold`` for the holdout's training keys."""
    train = holdout(spark, data_dir, seed).where(F.col("split") == "train").drop("split")
    return stratified_kfold(train, k, seed)
