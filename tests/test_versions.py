"""Current-version choice: latest landing, then the tie-break columns, then row content."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gyre.operators.versions import current_version
from gyre.session import checkpoint_dir, shared


def _rows():
    # Made-up snapshots: one hot key landed many times, ties on landed_at.
    rows = [("hot", f"2024-01-{1 + i % 28:02d} 00:00:00", "ENABLED", f"e{i}") for i in range(300)]
    rows += [("hot", "2024-02-01 00:00:00", "ENABLED", "late-b"),
             ("hot", "2024-02-01 00:00:00", "DISABLED", "late-a"),
             ("hot", "2024-02-01 00:00:00", None, "late-null"),
             ("one", "2023-05-05 00:00:00", "INVITED", "only"),
             ("tie", "2023-01-01 00:00:00", "ENABLED", "x"),
             ("tie", "2023-01-01 00:00:00", "ENABLED", "y")]
    return rows


def _frame(spark, rows, partitions):
    df = spark.createDataFrame(rows, "id string, landed_at string, state string, email string")
    return df.withColumn("landed_at", F.to_timestamp("landed_at")).repartition(partitions)


def test_latest_then_nulls_first_then_content(spark):
    got = {r.id: r for r in current_version(_frame(spark, _rows(), 5), "id", ["state"],
                                            {"n": F.count(F.lit(1))}).collect()}
    assert got["hot"].email == "late-null" and got["hot"].n == 303
    assert got["one"].email == "only" and got["one"].n == 1
    assert got["tie"].email in ("x", "y")


def test_choice_does_not_depend_on_arrival_order(spark):
    rows = _rows()
    first = {r.id: r.email for r in current_version(_frame(spark, rows, 3), "id", ["state"]).collect()}
    random.Random(7).shuffle(rows)
    second = {r.id: r.email for r in current_version(_frame(spark, rows, 7), "id", ["state"]).collect()}
    assert first == second


def test_shared_frame_keeps_its_rows_and_cuts_lineage(spark):
    df = _frame(spark, _rows(), 4)
    out = shared(current_version(df, "id", ["state"]))
    assert checkpoint_dir(spark)
    assert "LogicalRDD" in out._jdf.queryExecution().analyzed().toString()
    assert sorted(out.collect()) == sorted(current_version(df, "id", ["state"]).collect())
