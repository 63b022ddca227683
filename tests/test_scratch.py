"""Tests for the disk usage of materialized intermediate tables."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from topicloom.sources.scratch import materialize


def test_materialized_ids_compress_to_near_entropy_limit(spark):
    materialized_df = materialize(
        spark.range(20_000, numPartitions=1).select(
            F.md5(F.col("id").cast("string")).alias("id")
        )
    )
    assert materialized_df.distinct().count() == 20_000
    assert (
        sum(os.path.getsize(urlparse(uri).path) for uri in materialized_df.inputFiles())
        < 20_000 * 22
    )
