"""Each query against the DuckDB statement that states its result, over
the shared tables and over the copy with nulls, repeats and odd keys."""

import importlib

import pytest

from feed_checks import assert_same_rows, data_dir

CASES = [
    ("datasets", "read_price_archive", "READ_PRICE_ARCHIVE_SQL"),
    ("datasets", "wide_prices_to_long", "WIDE_PRICES_TO_LONG_SQL"),
    ("datasets", "normalize_broker_bars", "NORMALIZE_BROKER_BARS_SQL"),
    ("datasets", "read_news_csv", "READ_NEWS_CSV_SQL"),
    ("datasets", "flatten_news_payloads", "FLATTEN_NEWS_PAYLOADS_SQL"),
    ("datasets", "build_stocks", "BUILD_STOCKS_SQL"),
    ("datasets", "build_news", "BUILD_NEWS_SQL"),
    ("datasets", "price_cleaning_report", "PRICE_CLEANING_REPORT_SQL"),
    ("datasets", "news_cleaning_report", "NEWS_CLEANING_REPORT_SQL"),
    ("datasets", "price_source_disagreements", "PRICE_SOURCE_DISAGREEMENTS_SQL"),
    ("features", "returns_features", "RETURNS_FEATURES_SQL"),
    ("features", "moving_average_features", "MOVING_AVERAGE_FEATURES_SQL"),
    ("features", "volatility_features", "VOLATILITY_FEATURES_SQL"),
    ("features", "rsi_features", "RSI_FEATURES_SQL"),
    ("features", "macd_features", "MACD_FEATURES_SQL"),
    ("features", "sentiment_features", "SENTIMENT_FEATURES_SQL"),
    ("features", "direction_labels", "DIRECTION_LABELS_SQL"),
    ("features", "daily_sentiment", "DAILY_SENTIMENT_SQL"),
    ("features", "build_features", "BUILD_FEATURES_SQL"),
    ("features", "label_balance", "LABEL_BALANCE_SQL"),
    ("features", "latest_features", "LATEST_FEATURES_SQL"),
    ("reports", "merge_news_stocks_inner", "MERGE_NEWS_STOCKS_INNER_SQL"),
    ("reports", "merge_news_stocks_left", "MERGE_NEWS_STOCKS_LEFT_SQL"),
    ("reports", "merge_news_stocks_right", "MERGE_NEWS_STOCKS_RIGHT_SQL"),
    ("reports", "merge_news_stocks_outer", "MERGE_NEWS_STOCKS_OUTER_SQL"),
    ("reports", "alignment_report", "ALIGNMENT_REPORT_SQL"),
    ("reports", "key_overlap_tickers", "KEY_OVERLAP_TICKERS_SQL"),
    ("reports", "news_coverage_by_ticker", "NEWS_COVERAGE_BY_TICKER_SQL"),
    ("reports", "dataset_summary", "DATASET_SUMMARY_SQL"),
    ("reports", "preview_stocks", "PREVIEW_STOCKS_SQL"),
    ("reports", "news_preview", "NEWS_PREVIEW_SQL"),
    ("reports", "search_news_rows", "SEARCH_NEWS_ROWS_SQL"),
    ("reports", "ticker_universe", "TICKER_UNIVERSE_SQL"),
    ("reports", "universe_coverage", "UNIVERSE_COVERAGE_SQL"),
    ("reports", "select_tickers", "SELECT_TICKERS_SQL"),
    ("reports", "stale_tickers", "STALE_TICKERS_SQL"),
    ("reports", "feature_label_correlation", "FEATURE_LABEL_CORRELATION_SQL"),
    ("scoring", "latest_scores", "LATEST_SCORES_SQL"),
    ("scoring", "labelled_scores", "LABELLED_SCORES_SQL"),
    ("scoring", "roc_auc_by_horizon", "ROC_AUC_BY_HORIZON_SQL"),
    ("scoring", "classification_metrics_by_horizon", "CLASSIFICATION_METRICS_BY_HORIZON_SQL"),
    ("scoring", "confidence_threshold_by_horizon", "CONFIDENCE_THRESHOLD_BY_HORIZON_SQL"),
    ("scoring", "classify_signals", "CLASSIFY_SIGNALS_SQL"),
    ("scoring", "top_signals", "TOP_SIGNALS_SQL"),
    ("scoring", "export_latest_signals", "EXPORT_LATEST_SIGNALS_SQL"),
    ("scoring", "current_model_per_horizon", "CURRENT_MODEL_PER_HORIZON_SQL"),
    ("scoring", "next_model_versions", "NEXT_MODEL_VERSIONS_SQL"),
    ("evaluation", "daily_portfolio", "DAILY_PORTFOLIO_SQL"),
    ("evaluation", "equity_curve", "EQUITY_CURVE_SQL"),
    ("evaluation", "performance_metrics", "PERFORMANCE_METRICS_SQL"),
    ("evaluation", "backtest_summary", "BACKTEST_SUMMARY_SQL"),
    ("evaluation", "walk_forward_windows", "WALK_FORWARD_WINDOWS_SQL"),
    ("evaluation", "window_diagnostics", "WINDOW_DIAGNOSTICS_SQL"),
    ("monitoring", "feature_drift", "FEATURE_DRIFT_SQL"),
    ("monitoring", "high_confidence_accuracy", "HIGH_CONFIDENCE_ACCURACY_SQL"),
    ("monitoring", "model_health", "MODEL_HEALTH_SQL"),
    ("monitoring", "monitor_report", "MONITOR_REPORT_SQL"),
    ("realtime", "latest_quotes", "LATEST_QUOTES_SQL"),
    ("realtime", "market_snapshots", "MARKET_SNAPSHOTS_SQL"),
    ("monitoring", "monitor_report_history", "MONITOR_REPORT_HISTORY_SQL"),
    ("evaluation", "backtest_after_costs", "BACKTEST_AFTER_COSTS_SQL"),
    ("features", "news_event_study", "NEWS_EVENT_STUDY_SQL"),
    ("datasets", "chain_linked_prices", "CHAIN_LINKED_PRICES_SQL"),
    ("features", "news_word_returns", "NEWS_WORD_RETURNS_SQL"),
    ("realtime", "trade_execution_costs", "TRADE_EXECUTION_COSTS_SQL"),
    ("training", "time_split_cutoff", "TIME_SPLIT_CUTOFF_SQL"),
    ("training", "time_series_folds", "TIME_SERIES_FOLDS_SQL"),
    ("training", "class_weights", "CLASS_WEIGHTS_SQL"),
    ("training", "standardize_features", "STANDARDIZE_FEATURES_SQL"),
]

ODD_CASES = {"build_stocks", "build_news", "price_cleaning_report", "news_cleaning_report",
             "build_features", "latest_quotes", "market_snapshots", "roc_auc_by_horizon",
             "alignment_report", "latest_scores", "monitor_report_history", "backtest_after_costs", "news_event_study",
             "chain_linked_prices", "news_word_returns", "trade_execution_costs"}


def _run(spark, module, fn, sql, folder):
    m = importlib.import_module(f"tidemark.plans.{module}")
    assert_same_rows(getattr(m, fn)(spark, folder), getattr(m, sql), folder, tol=1e-7)


@pytest.mark.parametrize("module,fn,sql", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, module, fn, sql):
    _run(spark, module, fn, sql, data_dir("sf0.01"))


@pytest.mark.parametrize("module,fn,sql", [c for c in CASES if c[1] in ODD_CASES],
                         ids=[c[1] for c in CASES if c[1] in ODD_CASES])
def test_query_matches_sql_on_odd_rows(spark, module, fn, sql):
    _run(spark, module, fn, sql, data_dir("odd"))
