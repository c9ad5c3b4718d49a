"""Employees from staff sheets: matched by email or name, with departments,
jobs and work locations created as needed and managers linked in a second
pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import cells as C
from ledgerloom.operators.hierarchy import parent_lines
from ledgerloom.operators.merge import allocate_ids, with_scalars
from ledgerloom.session import cut_lineage


def _named_ids(values: DataFrame, stored: DataFrame | None, kind: str) -> DataFrame:
    """Ids of distinct names: stored ones (by equal name, case-insensitive)
    or new ones above the stored maximum."""
    v = values.select(F.col("name")).where(F.col("name").isNotNull()).distinct().withColumn(
        "_k", F.lower("name"))
    if stored is None:
        known = v.sparkSession.createDataFrame([], "_k string, id long")
        base = v.sparkSession.createDataFrame([(0,)], "_base long")
    else:
        known = stored.groupBy(F.lower("name").alias("_k")).agg(F.min("id").alias("id"))
        base = stored.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    d = v.join(known, "_k", "left")
    new = with_scalars(allocate_ids(d.where(F.col("id").isNull()).select("_k"), ["_k"], 0), base).select(
        "_k", (F.col("_base") + F.col("new_id")).alias("_new"))
    d = d.join(new, "_k", "left")
    return d.select(F.col("name").alias(kind), F.coalesce("id", "_new").cast("long").alias(f"{kind}_id"),
                    F.col("id").isNull().alias(f"{kind}_created"))


def plan_employees(rows: DataFrame, employees: DataFrame | None = None,
                   departments: DataFrame | None = None, jobs: DataFrame | None = None,
                   locations: DataFrame | None = None) -> DataFrame:
    """Employees from rows with ``name``, ``email``, ``department``, ``job``,
    ``location`` and ``manager_email``.

    Rows are folded by email (lower case), else by name: the first row by
    (``_source``, ``_row``) gives the values.  An employee matches a stored
    one by email, else by exact name (update), or is created with an id above
    the stored maximum.  Department, job and location names resolve to stored
    records or new ones, once per distinct name.  The manager is the employee
    whose email equals ``manager_email`` (null when unknown or the employee
    itself).
    """
    email = F.lower(C.cell("email"))
    d = rows.withColumn("_email", email).withColumn("_name", C.clean_text("name"))
    d = d.where(F.col("_name") != "")
    d = d.withColumn("_key", F.coalesce(F.col("_email"), F.concat(F.lit("name:"), F.col("_name"))))
    people = d.groupBy("_key").agg(F.min(F.struct(
        "_source", "_row", "_name", "_email", C.clean_text("department").alias("department"),
        C.clean_text("job").alias("job"), C.clean_text("location").alias("location"),
        F.lower(C.cell("manager_email")).alias("manager_email"))).alias("f"))
    people = people.select("_key", "f._name", "f._email", "f.department", "f.job", "f.location", "f.manager_email")
    if employees is not None:
        by_email = employees.where(F.col("work_email").isNotNull()).groupBy(
            F.lower("work_email").alias("_email")).agg(F.min("id").alias("_by_email"))
        by_name = employees.groupBy(F.col("name").alias("_name")).agg(F.min("id").alias("_by_name"))
        people = people.join(by_email, "_email", "left").join(by_name, "_name", "left")
        stored_id = F.coalesce("_by_email", "_by_name")
        base = employees.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    else:
        stored_id = F.lit(None).cast("long")
        base = rows.sparkSession.createDataFrame([(0,)], "_base long")
    people = people.withColumn("_stored", stored_id)
    new = with_scalars(allocate_ids(people.where(F.col("_stored").isNull()).select("_key"), ["_key"], 0), base)
    people = people.join(new.select("_key", (F.col("_base") + F.col("new_id")).alias("_new")), "_key", "left")
    people = cut_lineage(people.withColumn("employee_id", F.coalesce("_stored", "_new").cast("long")))
    for kind, stored in (("department", departments), ("job", jobs), ("location", locations)):
        ids = _named_ids(people.select(F.col(kind).alias("name")), stored, kind)
        people = people.join(ids, kind, "left")
    managers = people.where(F.col("_email").isNotNull()).select(
        F.col("_email").alias("manager_email"), F.col("employee_id").alias("_mgr"))
    people = people.join(managers, "manager_email", "left")
    manager: Column = F.when(F.col("_mgr") != F.col("employee_id"), F.col("_mgr"))
    return people.select(
        "employee_id", F.col("_name").alias("name"), F.col("_email").alias("email"),
        F.when(F.col("_stored").isNull(), F.lit("create")).otherwise(F.lit("update")).alias("action"),
        "department", "department_id", "job", "job_id", "location", "location_id",
        manager.cast("long").alias("manager_id"))


def check_reporting_lines(employees: DataFrame) -> DataFrame:
    """Level, top manager and team size of ``employees`` (employee_id, manager_id), and who can't be
    loaded because managers lead in a loop."""
    lines = parent_lines(employees.select(F.col("employee_id").alias("id"), F.col("manager_id").alias("parent_id")))
    return lines.select(F.col("id").alias("employee_id"), "status", "top_id", "level", F.col("below").alias("team_size"))
