"""Where jobs write their tables when the caller names no folder: under the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from lendscope.plans.reuse import shared_root


def output_root(spark: SparkSession) -> str:
    return shared_root(spark) + "/lendscope-outputs"


def new_output_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run's outputs of ``kind``."""
    return f"{output_root(spark)}/{kind}/{uuid.uuid4().hex}"
