"""Duplicate members, labels, list prices, activity summaries, the night's run, SQL reports and escalations,
on the extracts and on small rows made up for these tests.
"""

import datetime as dt
import random

from pyspark.sql import functions as F

from kpiwatch.operators import duplicates, list_prices, spellings
from kpiwatch.plans import activity, jobs, maintenance, monitoring, nightly, sql_reports
from kpiwatch.schemas import ANOMALY_LOG, STATUS_UPDATES
from kpiwatch.sources.tables import Tables, conform, table_path
from kpiwatch.sources.warehouse import Warehouse
from kpiwatch.streaming import escalations


def _one_error_apart(a, b):
    if a == b:
        return True
    edits = {a[:i] + a[i + 1:] for i in range(len(a))}
    if len(a) == len(b):
        differs = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differs) == 1 or (len(differs) == 2 and differs[1] == differs[0] + 1
                                     and a[differs[0]] == b[differs[1]] and a[differs[1]] == b[differs[0]])
    return b in edits or a in {b[:i] + b[i + 1:] for i in range(len(b))}


def test_duplicates_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice("ab1 ") for _ in range(rng.randrange(7))) or None, rng.choice([None, "x", "X "]))
            for i in range(160)]
    df = spark.createDataFrame(rows, "id bigint, label string, kind string")
    key = {i: ((k or "").lower().strip() if k else None, "".join((n or "").split())) for i, n, k in rows}
    group = {i: i for i, _, _ in rows}
    pairs = [(i, j) for i in key for j in key if i < j and key[i][1] and key[j][1] and key[i][0] == key[j][0]
             and _one_error_apart(key[i][1], key[j][1])
             and [c for c in key[i][1] if c == "1"] == [c for c in key[j][1] if c == "1"]]
    for _ in rows:
        for i, j in pairs:
            group[i] = group[j] = min(group[i], group[j])
    expected = {i: group[i] for pair in pairs for i in pair}
    found = {r.member_id: r.group_id for r in duplicates.find_duplicates(df, "id", "label", ("kind",)).collect()}
    assert found == expected and len(set(found.values())) > 3
    assert duplicates.find_duplicates(df.limit(0), "id", "label").collect() == []


def test_standardised_tables_stay_as_they_are(spark, data_dir, scratch):
    wh = Warehouse(spark, scratch)
    tables = Tables(spark, str(data_dir / "odd"))
    for name in spellings.LABELLED:
        wh.replace(name, tables(name))
    before = {n: wh.read(n).count() for n in spellings.LABELLED}
    first = maintenance.standardise_labels(wh)
    assert first.where("stored_value != label").count() > 0
    assert maintenance.standardise_labels(wh).where("stored_value != label").count() == 0
    assert {n: wh.read(n).count() for n in spellings.LABELLED} == before


def test_list_price_periods(spark):
    day = dt.date(2024, 1, 10)
    rows = [(3, 1, day, 5, 6), (4, 1, day, 7, 8), (5, 1, dt.date(2024, 3, 1), 8, 9), (6, 1, None, 1, 1), (7, 2, day, 0, 3),
            (8, None, day, 2, 3)]
    changes = spark.createDataFrame(rows, "change_id bigint, product_id bigint, change_date date, old_price int, new_price int")
    found = list_prices.price_periods(changes).orderBy("product_id", F.col("valid_to").asc_nulls_last()).collect()
    assert [tuple(r) for r in found] == [
        (1, None, dt.date(2024, 1, 9), 5, 3), (1, day, dt.date(2024, 2, 29), 8, 4), (1, dt.date(2024, 3, 1), None, 9, 5)]


def test_activity_over_any_span(spark, data_dir, scratch):
    facts = Tables(spark, str(data_dir / "sf0.01")).facts
    wh = Warehouse(spark, scratch)
    late = F.col("metric_id") % 3 == 0
    for part in (facts.where(~late), facts.where(late), facts.limit(500)):
        activity.refresh_activity(wh, part)
    exact = facts.where("metric_date between '2023-02-10' and '2023-03-20'").agg(
        F.count_distinct("store_id"), F.count_distinct("product_id")).first()
    for _ in range(2):
        estimated = activity.active_between(wh, "2023-02-10", "2023-03-20").first()
        assert all(abs(a - b) <= 0.05 * b for a, b in zip(estimated, exact))
        activity.compact_activity(wh)
    assert tuple(activity.active_between(wh, "1999-01-01", "1999-01-02").first()) == (0, 0)
    days = facts.select("metric_date").distinct()
    spans = (7, 28, 90, 365)
    counts = (days.select(F.col("metric_date").alias("period_end"), F.explode(F.array(*map(F.lit, spans))).alias("days"))
              .join(facts.select("metric_date", "store_id", "product_id").distinct(),
                    F.expr("metric_date between date_sub(period_end, days - 1) and period_end"))
              .groupBy("period_end", "days").agg(F.count_distinct("store_id").alias("s"), F.count_distinct("product_id").alias("p")))
    both = activity.active_counts_by_period(wh).join(counts, ["period_end", "days"], "full")
    wrong = both.where("s is null or active_stores_est is null or abs(active_stores_est - s) > 0.05 * s"
                       " or abs(products_sold_est - p) > 0.05 * p")
    assert both.count() == days.count() * 4 and wrong.count() == 0


def test_a_second_night_adds_nothing(spark, data_dir, scratch):
    wh = Warehouse(spark, scratch)
    tables = Tables(spark, str(data_dir / "sf0.001"))
    for name in ("anomaly_log", "root_cause_drivers"):
        wh.replace(name, tables(name))
    first = {r.stage: r for r in nightly.nightly_run(wh, tables, "2024-12-31").collect()}
    written = {n: wh.read(n).count() for n in first}
    assert all(r.rows_read == r.rows_accepted + r.rows_rejected for r in first.values())
    for name in ("dim_stores", "fact_kpi_metrics", "pricing_changes"):
        assert first[name].rows_accepted == written[name] > 0
    assert written["anomaly_log"] == tables.anomaly_log.count() + first["anomaly_log"].rows_accepted
    new = wh.read("anomaly_log").where("detection_date = timestamp_ntz'2025-01-01'")
    assert new.count() == new.where("narrative is not null").count() == first["anomaly_log"].rows_accepted
    second = {r.stage: r for r in nightly.nightly_run(wh, tables, "2024-12-31").collect()}
    assert second["anomaly_log"].rows_accepted == 0
    assert {n: wh.read(n).count() for n in first} == written


def test_other_sessions_query_the_reports(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    names = ("fact_kpi_metrics", "dim_stores", "dim_products", "dim_regions", "anomaly_log", "root_cause_drivers")
    folders = {n: table_path(root, n) for n in names} | {"anomaly_log": f"{scratch}/log"}
    log = Tables(spark, root).anomaly_log
    log.write.parquet(folders["anomaly_log"])
    sql_reports.publish_sql_reports(spark, folders)
    other = spark.newSession()

    def rows(df, columns):
        return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*columns).collect()), key=str)

    for name in sql_reports.VIEWS:
        expected = getattr(jobs, name)(spark, root)
        assert rows(other.table(name), expected.columns) == rows(expected, expected.columns), name
    expected = jobs.recent_anomalies(spark, root)
    assert rows(other.sql("SELECT * FROM recent_anomalies(30, DATE'2024-12-31')"), expected.columns) == rows(expected, expected.columns)
    assert other.sql("SELECT * FROM kpi_data(DATE'2024-12-31', DATE'2024-12-01')").count() == 0
    december = "kpi_data(DATE'2024-12-01', DATE'2024-12-31')"
    expected = jobs.kpi_data(spark, root).where("metric_date between '2024-12-01' and '2024-12-31'")
    assert rows(other.sql(f"SELECT * FROM {december}"), expected.columns) == rows(expected, expected.columns)
    plan = other.sql(f"SELECT sum(revenue) FROM {december}")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(metric_date,2024-12-01)" in plan
    # the reports read what the folders hold now
    log.limit(1).write.mode("append").parquet(folders["anomaly_log"])
    assert other.table("anomaly_dashboard").count() == log.count() + 1


def _row(spark, schema, **values):
    names = ", ".join(f"{n} {schema[n].dataType.simpleString()}" for n in values)
    return conform(spark.createDataFrame([tuple(values.values())], names), schema)


def test_late_requests_withdraw_and_open_escalations(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    logs, requests = f"{scratch}/log", f"{scratch}/requests"
    at = dt.datetime(2024, 5, 1)

    def land(anomalies=(), asked=()):
        for i, status, hours in anomalies:
            _row(spark, ANOMALY_LOG, anomaly_id=i, status=status, assigned_to="a", detection_date=at + dt.timedelta(hours=hours)) \
                .write.mode("append").parquet(logs)
        for u, i, status, who, hours in asked:
            _row(spark, STATUS_UPDATES, update_id=u, anomaly_id=i, status=status, assigned_to=who,
                 requested_at=at + dt.timedelta(hours=hours)).write.mode("append").parquet(requests)
        escalations.stream_escalations(spark, logs, requests, wh, f"{scratch}/ckpt", max_files=1).awaitTermination()
        return {r.anomaly_id: r.assigned_to for r in escalations.open_escalations(wh).collect()}

    assert land([(1, "new", 0), (2, "resolved", 0), (3, None, 0)], [(1, 99, "new", None, 71)]) == {}
    assert land(asked=[(2, 99, "nonsense", None, 72)]) == {1: "a"}  # the clock reaches the deadline
    assert land(asked=[(3, 1, "investigating", None, 10)]) == {}  # late, but made in time
    assert land(asked=[(4, 2, "new", "b", 20), (3, 1, "investigating", None, 10), (5, 1, "new", None, 73)]) == {2: "b"}
    assert land([(4, "new", -5)]) == {2: "b", 4: "a"}
    events = wh.read("escalation_history").groupBy("anomaly_id").agg(F.count("*").alias("n")).collect()
    assert {r.anomaly_id: r.n for r in events} == {1: 2, 2: 1, 4: 1}


def test_totals_too_large_for_the_log_are_rejected(spark, scratch, data_dir):
    tables = Tables(spark, str(data_dir / "sf0.001"))
    wh = Warehouse(spark, scratch)
    for name in ("anomaly_log", "root_cause_drivers"):
        wh.replace(name, tables(name).limit(0))
    day = F.col("metric_date") == "2024-12-20"
    facts = tables.facts.withColumn("revenue", F.when(day, F.lit(9 * 10**12)).otherwise(F.col("revenue")).cast("decimal(15,2)"))
    many = facts.union(facts.where(day).withColumn("metric_id", -F.col("metric_id")))
    found = monitoring.run_detection(wh, many, tables.stores, tables.products, tables.regions, "2024-12-31")
    rejected = found["rejected"].where("actual_value is null").collect()
    assert [(r.kpi_type, str(r.metric_date)) for r in rejected] == [("revenue", "2024-12-20")]
