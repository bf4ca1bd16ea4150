"""Archive maintenance jobs: repair corrupt copies and release content from quarantine."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from packhouse.operators import store_checks
from packhouse.plans.workspace import Workspace
from packhouse.runtime import materialize
from packhouse.skew import lookup
from packhouse.sources.content import attach_bytes


def repair_content_store(workspace: Workspace, entries: DataFrame) -> DataFrame:
    """Restore missing or corrupt copies from intact files in the store or in ``entries``.

    Returns one row per affected copy, with its recovery source and the ``size`` written.
    """
    sources = store_checks.list_recovery_sources(workspace.store.files(), entries)
    plan = materialize(store_checks.plan_repairs(workspace.origins.read(), sources))
    restorable = plan.filter("source IS NOT NULL").withColumnRenamed("name", "target")
    failures = workspace.store.put(
        attach_bytes(restorable, sources, ["source_kind", "source"])
    )
    return plan.join(failures.toDF("name", "failure"), "name", "left").selectExpr(
        "name",
        "origin_id",
        "problem",
        "source_kind",
        "source",
        "if(failure IS NULL, n_bytes, NULL) AS size",
    )


def release_from_quarantine(
    workspace: Workspace,
    now: datetime,
    embargo: timedelta = store_checks.EMBARGO_PERIOD,
) -> DataFrame:
    """Copy content whose embargo has expired by ``now`` to the repository and close its origins.

    Returns the decision for every origin that was open. An origin is closed only after its file
    is fully written to the repository; if the copy fails, it stays open as ``copy_failed``.
    """
    origins = workspace.origins
    store_files = workspace.copies_of(origins.read().filter("is_open"))
    decisions = materialize(
        store_checks.evaluate_quarantine_release(
            origins.read(), store_files, now, embargo
        )
    )
    releasable = decisions.filter("decision = 'release'").withColumn(
        "target", col("name")
    )
    copies = releasable.select("name", "target", "hash").distinct()
    failures = workspace.repository.put(attach_bytes(copies, store_files, ["name"]))

    outcomes = lookup(decisions, failures.toDF("name", "failure"), "name").selectExpr(
        "origin_id",
        "embargo_end",
        "if(decision = 'release' AND failure IS NOT NULL, 'copy_failed', decision) AS decision",
    )
    released_ids = outcomes.filter("decision = 'release'").selectExpr("origin_id AS id")
    if not released_ids.isEmpty():
        origins_to_close = (
            origins.read().filter("is_open").join(released_ids, "id", "left_semi")
        )
        origins.upsert(origins_to_close.withColumn("is_open", lit(False)))
    return outcomes
