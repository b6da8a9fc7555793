"""Triage and clean-up of the warehouse's anomaly log.

Each step writes new snapshots of the tables it changes (Parquet has no
UPDATE or DELETE) and returns its result read back from what it wrote.  The
snapshot being read is never overwritten, so a failed step leaves the
previous state readable and can simply be rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiwatch.operators import drivers, incidents, spellings, triage
from kpiwatch.schemas import ANOMALY_LOG, ROOT_CAUSE_DRIVERS
from kpiwatch.sources.warehouse import Warehouse


def apply_status_updates(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Apply a batch of triage requests; returns each changed anomaly's final state.

    Writes the new log snapshot, the refused requests (``status_update_rejects``)
    and the per-anomaly results (``status_update_results``).
    """
    log = warehouse.read("anomaly_log", ANOMALY_LOG)
    snapshot, changed = triage.apply_status_updates(log, updates)
    warehouse.replace("status_update_rejects", triage.status_update_rejects(log, updates))
    warehouse.replace("status_update_results", changed)
    warehouse.replace("anomaly_log", snapshot)
    return warehouse.read("status_update_results")


def write_narratives(warehouse: Warehouse) -> DataFrame:
    """Fill the log's empty narratives in a new snapshot; a second run changes nothing."""
    told = drivers.anomaly_narratives(
        warehouse.read("anomaly_log", ANOMALY_LOG), warehouse.read("root_cause_drivers", ROOT_CAUSE_DRIVERS))
    warehouse.replace("anomaly_log", told)
    return warehouse.read("anomaly_log", ANOMALY_LOG)


def dedupe_anomaly_log(warehouse: Warehouse) -> DataFrame:
    """Collapse rerun copies to the first logged row per (date, KPI), drivers included."""
    kept, kept_drivers = triage.dedupe_anomaly_log(
        warehouse.read("anomaly_log", ANOMALY_LOG), warehouse.read("root_cause_drivers", ROOT_CAUSE_DRIVERS))
    # Drivers first: a run that stops in between leaves no driver without its
    # anomaly, and the next run finds the same rows to remove.
    warehouse.replace("root_cause_drivers", kept_drivers)
    warehouse.replace("anomaly_log", kept)
    return warehouse.read("anomaly_log", ANOMALY_LOG)


def purge_anomalies(warehouse: Warehouse, ids: DataFrame) -> DataFrame:
    """Delete the anomalies in ``ids`` and all their drivers; report rows lost per table."""
    before = {
        "anomaly_log": warehouse.read("anomaly_log", ANOMALY_LOG),
        "root_cause_drivers": warehouse.read("root_cause_drivers", ROOT_CAUSE_DRIVERS),
    }
    # The id set is staged so both deletions see the same ids.
    warehouse.replace("purge_ids", ids.select("anomaly_id").distinct())
    kept_log, kept_drivers = triage.purge_anomalies(
        before["anomaly_log"], before["root_cause_drivers"], warehouse.read("purge_ids"))
    # Drivers first, as in the de-duplication.
    warehouse.replace("root_cause_drivers", kept_drivers)
    warehouse.replace("anomaly_log", kept_log)
    rows = None
    for name, old in before.items():
        b = old.agg(F.count(F.lit(1)).alias("rows_before"))
        a = warehouse.read(name).agg(F.count(F.lit(1)).alias("rows_after"))
        r = b.crossJoin(a).select(
            F.lit(name).alias("table_name"), "rows_before",
            (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"), "rows_after")
        rows = r if rows is None else rows.unionByName(r)
    return rows


def group_incidents(warehouse: Warehouse) -> DataFrame:
    """Write the ``incidents`` table and each log row's incident (``anomaly_incidents``), which is returned."""
    log = warehouse.read("anomaly_log", ANOMALY_LOG)
    warehouse.replace("anomaly_incidents", incidents.group_incidents(
        log, warehouse.read("root_cause_drivers", ROOT_CAUSE_DRIVERS)))
    grouped = warehouse.read("anomaly_incidents")
    warehouse.replace("incidents", incidents.incident_table(grouped, log))
    return grouped


def standardise_labels(warehouse: Warehouse, labelled=spellings.LABELLED) -> DataFrame:
    """Write the tables of ``labelled`` with one label for each group of spellings; returns the labels."""
    tables = {name: warehouse.read(name) for name in labelled}
    warehouse.replace("standard_labels", spellings.all_standard_labels(tables, labelled))
    labels = warehouse.read("standard_labels")
    for name, columns in labelled.items():
        warehouse.replace(name, spellings.with_standard_labels(tables[name], name, labels, columns))
    return labels
