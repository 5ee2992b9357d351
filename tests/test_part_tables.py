"""Part tables: small merges rewrite little, and unfinished ones change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cardlake.sources.part_tables import PartTable


def test_unfinished_merge_leaves_the_old_version(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    table = PartTable(spark, f"{tmp_path}/t", rows.schema)
    assert table.read().collect() == []
    table.replace(rows, F.col("id"), ["1", "2"], {"seen": 2})

    failing = rows.select("id", F.when(F.col("id") == 2, F.raise_error(F.lit("lost"))).otherwise("c").alias("v"))
    with pytest.raises(Exception, match="lost"):
        table.replace(failing, F.col("id"), ["1", "2"])
    assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "b")] and table.manifest().version == 1

    table.replace(rows.filter("id = 3"), F.col("id"), ["2"])
    assert sorted(map(tuple, table.read().collect())) == [(1, "a")] and table.manifest().info == {"seen": 2}
    with pytest.raises(ValueError):
        table.replace(rows, F.col("id"), ["1"])
