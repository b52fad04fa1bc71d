"""Jobs against the expected-result SQL stored beside them, run by DuckDB over the
same tables at sf0.01."""

import duckdb
import pytest

from pricetide.oracles import oracle_queries
from pricetide.plans import card_jobs, series_jobs, update_jobs

JOBS = {
    "price_points": card_jobs.price_points,
    "build_features": card_jobs.build_features,
    "training_rows": card_jobs.training_rows,
    "scoring_rows": card_jobs.scoring_rows,
    "trade_report_baseline": card_jobs.trade_report_baseline,
    "action_summary": card_jobs.action_summary_job,
    "top_actions": card_jobs.top_actions,
    "card_price_series": card_jobs.card_price_series,
    "history_lengths": card_jobs.history_lengths,
    "platform_stats": card_jobs.platform_stats,
    "describe_prices": card_jobs.describe_prices,
    "daily_price_index": card_jobs.daily_price_index,
    "null_profile": card_jobs.null_profile,
    "late_updates": update_jobs.late_updates,
    "update_coverage": update_jobs.update_coverage,
    "refresh_shape": update_jobs.refresh_shape,
    "dataset_inventory": card_jobs.dataset_inventory,
    "distinct_names": card_jobs.distinct_names,
    "duplicate_cards": card_jobs.duplicate_cards,
    "build_features_daily": card_jobs.build_features_daily,
    "holdout_split": card_jobs.holdout_split,
    "time_series_folds": card_jobs.time_series_folds,
    "baseline_forecast_metrics": card_jobs.baseline_forecast_metrics,
    "feature_slice": card_jobs.feature_slice,
    "conditional_counts": card_jobs.conditional_counts,
    "price_extrema": card_jobs.price_extrema,
    "dataset_status": card_jobs.dataset_status,
    "describe_history_lengths": card_jobs.describe_history_lengths,
    "cards_by_name": card_jobs.cards_by_name,
    "parse_series_lines": series_jobs.parse_series_lines,
    "series_class_balance": series_jobs.series_class_balance,
    "shuffled_series": series_jobs.shuffled_series,
    "validation_split": series_jobs.validation_split,
}


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in ("cards", "price_updates", "series_lines"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return _duck(sf001)


def test_every_oracle_has_a_job():
    assert set(oracle_queries()) <= set(JOBS)


ODD_CHECKS = ["trade_report_baseline", "late_updates", "update_coverage", "dataset_inventory", "duplicate_cards",
              "history_lengths", "platform_stats", "dataset_status", "parse_series_lines", "holdout_split"]
