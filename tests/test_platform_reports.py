"""Boundary tests for the cost, latency and data quality reports."""

from datetime import date, timedelta
from decimal import Decimal

from tests.support import at, index_by_key, make_df, values
from wardlake.operators import budgets, monitoring, quality, spend, spend_anomalies
from wardlake.plans.layers import AS_OF
from wardlake.sources.schemas import METERING, MONTHLY_BUDGETS, QUERY_HISTORY


def make_metering_row(warehouse, credits, start_time=AS_OF):
    return {
        "warehouse_name": warehouse,
        "credits_used": Decimal(credits),
        "start_time": start_time,
    }


def test_spend_equal_to_budget_is_warning_for_daily_and_exceeded_for_monthly(spark):
    metering_df = make_df(
        spark,
        METERING,
        [
            make_metering_row("full", 50),
            make_metering_row("near", "37.5"),
            make_metering_row("free", 1),
        ],
    )
    assert index_by_key(
        spend.cost_today(metering_df, AS_OF), "warehouse_name", "budget_status"
    ) == {
        "full": "WARNING: 75%+",
        "near": "NORMAL: 50-75%",
        "free": "HEALTHY: <50%",
    }
    budget_rows = [
        {
            "budget_month": date(2024, 1, 1),
            "warehouse_name": name,
            "monthly_budget_usd": amount,
        }
        for name, amount in {"full": 100, "near": 100, "free": 0, "idle": 100}.items()
    ]
    report_df = budgets.budget_utilization(
        metering_df, make_df(spark, MONTHLY_BUDGETS, budget_rows), AS_OF
    )
    assert index_by_key(report_df, "warehouse_name", "budget_status") == {
        "full": "BUDGET EXCEEDED",
        "near": "APPROACHING LIMIT",
        "free": None,
        "idle": "WITHIN BUDGET",
    }


def test_z_score_at_threshold_gets_lower_severity(spark):
    credits_today = {
        "1.5": "0.35",
        "2": "0.4",
        "3": "0.5",
        "above 3": "0.5001",
        "steady": "9",
    }
    history_rows = [
        make_metering_row(
            name, "0.2" if name == "steady" else credits, AS_OF - timedelta(days_ago)
        )
        for name in credits_today
        for days_ago, credits in enumerate(["0.1", "0.2", "0.3"], start=1)
    ]
    baseline_df = spend_anomalies.cost_baseline(
        make_df(spark, METERING, history_rows), AS_OF
    )
    metering_df = make_df(
        spark, METERING, [make_metering_row(*entry) for entry in credits_today.items()]
    )
    anomalies_df = spend_anomalies.cost_anomalies(metering_df, baseline_df, AS_OF)
    assert index_by_key(anomalies_df, "warehouse_name", "anomaly_severity") == {
        "2": "MODERATE ANOMALY (1.5σ+)",
        "3": "HIGH ANOMALY (2σ+)",
        "above 3": "CRITICAL ANOMALY (3σ+)",
    }


def test_quota_resets_monthly(spark):
    credits_by_time = {
        "2023-12-31 22:59": 800,
        "2024-01-01 00:10": 799,
        "2024-01-09 07:30": 301,
    }
    rows = [
        make_metering_row("CLINICAL_CDC_WH", credits, at(timestamp))
        for timestamp, credits in credits_by_time.items()
    ]
    assert values(budgets.quota_crossings(make_df(spark, METERING, rows))) == [
        (date(2023, 12, 1), 800, at("2023-12-31 22:00"), None, None),
        (date(2024, 1, 1), 1100, *[at("2024-01-09 07:00")] * 3),
    ]


def test_selected_queries_are_priced_by_warehouse_size(spark):
    rows = [
        {"query_id": size, "warehouse_size": size, "total_elapsed_time": 3_600_000}
        for size in ("XSMALL", "6XLARGE", "X-Small", "LARGE")
    ]
    costs_df = spend.query_cost(
        make_df(spark, QUERY_HISTORY, rows), ["XSMALL", "6XLARGE", "X-Small"]
    )
    costs = index_by_key(costs_df, "query_id", "estimated_cost_usd")
    assert costs == {"XSMALL": 2, "6XLARGE": 1024, "X-Small": 0}


def test_latency_percentiles_for_1_to_100_ms(spark):
    rows = [
        {"query_name": "panel", "execution_status": "SUCCESS", "total_elapsed_time": ms}
        for ms in [*range(1, 101), None]
    ]
    expected_stats = (101, 100, 1, 50.5, 50.5, 1, 100, 96, 100, 99.0, True)
    report_df = monitoring.latency_report(make_df(spark, QUERY_HISTORY, rows))
    assert values(report_df) == [(None, *expected_stats), ("panel", *expected_stats)]


def test_counts_violations_of_custom_constraints(spark):
    rows = [
        {"id": "1", "mrn": "🙂🙂"},
        {"id": "1", "mrn": "🙂🙂"},
        {"id": "2", "mrn": "abc"},
        {},
    ]
    constraints = quality.Constraints(
        "id", not_null=["mrn"], unique=["mrn"], max_length={"mrn": 2}
    )
    report_df = quality.constraint_violations(
        make_df(spark, "id string, mrn string", rows), constraints
    )
    violations = index_by_key(report_df, "rule", "violations")
    assert violations == {"primary_key": 2, "unique": 1, "not_null": 1, "max_length": 1}
