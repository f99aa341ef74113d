"""Tests for the sharded lookup of corpus counts on data skewed toward one duplicated row."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from offerscore.llm.shards import ArrowStep, run_sharded_lookup, factorise_keys
from tests.support import assert_rows


def test_duplicate_rows_are_distributed_counted_and_shuffled_once(spark, capsys):
    def build_requests(shard: pa.Table) -> pa.Table:
        keys, counts = np.unique(shard["key"], return_counts=True)
        return pa.table(
            {"hash": keys.astype(np.uint64) << 60, "key": keys, "count": counts}
        )

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        key_codes = factorise_keys(requests["key"])
        return pa.table({"total": np.bincount(key_codes, requests["count"])[key_codes]})

    def attach_totals(shard: pa.Table, responses: pa.Table) -> pa.Table:
        keys = np.unique(shard["key"])
        return pa.table(
            {"key": keys, "total": responses["total"], "rows": [len(shard)] * len(keys)}
        )

    skewed_df = spark.range(4000).select(
        F.least("id", F.lit(9)).alias("key"), F.lit("x").alias("text")
    )
    steps = ArrowStep(build_requests, "key bigint, count bigint"), ArrowStep(
        aggregate_counts, "total double"
    )
    result_df = run_sharded_lookup(
        skewed_df,
        *steps,
        ArrowStep(attach_totals, "key int, total int, rows int"),
        16_500,
        1,
    )
    assert max(row.rows for row in result_df.collect()) < 600
    result_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out
    assert_rows(
        result_df.drop("rows").distinct(), [*[(key, 1) for key in range(9)], (9, 3991)]
    )
