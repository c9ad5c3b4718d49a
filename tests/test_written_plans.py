"""Every load job writes its plan, rejects and snapshot; a second run into the same folder changes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.merge import upserted, verify_plan


def files(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(folder) for f in names}


def test_upserted_creates_updates_and_keeps(spark):
    target = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "id long, code string, size int")
    plan = spark.createDataFrame(
        [("update", 2, "b", 7), ("create", None, "d", 8), ("create", None, "c", None), ("unchanged", 1, "a", 9)],
        "action string, stored long, code string, size int")
    after = upserted(target, plan, ["code"], "stored", {"code": F.col("code"), "size": F.col("size")})
    assert sorted(map(tuple, after.collect())) == [(1, "a", 5), (2, "b", 7), (3, "c", None), (4, "d", 8)]


def test_verify_lists_only_what_differs(spark):
    plan = spark.createDataFrame([(1, "update", 5), (2, "update", 6), (3, "delete", None), (4, "delete", None)],
                                 "id long, _action string, size int")
    stored = spark.createDataFrame([(1, 5), (2, 0), (4, 1)], "id long, size int")
    assert sorted(map(tuple, verify_plan(stored, plan, "id").collect())) == [(2, "size", "6", "0"), (4, "_deleted", "true", "false")]
