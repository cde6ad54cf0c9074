"""Declared schemas of the raw feeds and the canonical tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
DT, TS, B = T.DateType(), T.TimestampType(), T.BooleanType()


def table_schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw feeds ---------------------------------------------------------------

PRICE_FILES = table_schema(
    ("row_id", L), ("member", S), ("date", S), ("symbol", S), ("open", S),
    ("high", S), ("low", S), ("close", S), ("volume", S))

VENDOR_BAR = table_schema(("ticker", S), ("Open", D), ("High", D), ("Low", D),
                     ("Close", D), ("Volume", D))
VENDOR_BATCHES = table_schema(("batch_id", L), ("Date", DT),
                         ("bars", T.ArrayType(VENDOR_BAR)))

BROKER_BARS = table_schema(
    ("bar_id", L), ("symbol", S), ("timestamp", TS), ("open", D), ("high", D),
    ("low", D), ("close", D), ("volume", D), ("trade_count", L), ("vwap", D))

NEWS_ARTICLES = table_schema(
    ("ingest_seq", L), ("Date", S), ("Article_title", S), ("Stock_symbol", S),
    ("Url", S), ("Publisher", S), ("Author", S), ("Article", S),
    ("Lsa_summary", S), ("Luhn_summary", S), ("Textrank_summary", S),
    ("Lexrank_summary", S), ("sentiment_score", D))

NEWS_PAYLOADS = table_schema(("request_id", L), ("ticker", S),
                        ("requested_at", TS), ("body", S))

# JSON layout of one news API response body.
NEWS_BODY = table_schema(
    ("status", S), ("totalResults", L), ("code", S), ("message", S),
    ("articles", T.ArrayType(table_schema(
        ("source", table_schema(("id", S), ("name", S))),
        ("author", S), ("title", S), ("description", S), ("url", S),
        ("urlToImage", S), ("publishedAt", S), ("content", S)))))

QUOTES = table_schema(("quote_id", L), ("ticker", S), ("bid_price", D),
                 ("bid_size", D), ("ask_price", D), ("ask_size", D),
                 ("timestamp", TS))

TRADES = table_schema(("trade_id", L), ("ticker", S), ("price", D), ("size", D),
                 ("timestamp", TS), ("exchange", S),
                 ("conditions", T.ArrayType(S)))

PREDICTIONS = table_schema(("prediction_id", L), ("date", DT), ("ticker", S),
                      ("horizon", S), ("model_version", S),
                      ("confidence", D), ("scored_at", TS))

MODEL_REGISTRY = table_schema(
    ("entry_id", L), ("horizon", S), ("version", S), ("model_type", S),
    ("accuracy", D), ("roc_auc", D), ("precision", D), ("recall", D),
    ("f1", D), ("confidence_threshold", D), ("train_rows", L),
    ("test_rows", L), ("train_from", DT), ("train_to", DT),
    ("test_from", DT), ("test_to", DT), ("trained_at", TS),
    ("model_file", S))

INDEX_MEMBERS = table_schema(("Symbol", S), ("Security", S), ("Sector", S),
                        ("Date_added", S))

PRICE_ARCHIVES = table_schema(("archive_id", L), ("path", S), ("content", T.BinaryType()))

MONITOR_HISTORY = table_schema(
    ("entry_id", L), ("checked_at", TS), ("horizon", S), ("status", S),
    ("rows_evaluated", L), ("current_accuracy", D), ("current_auc", D),
    ("stored_accuracy", D), ("stored_auc", D), ("accuracy_drop", D),
    ("auc_drop", D), ("calibration_accuracy", D), ("drift_status", S),
    ("drifted_features", T.ArrayType(S)))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "price_files": PRICE_FILES,
    "vendor_batches": VENDOR_BATCHES,
    "broker_bars": BROKER_BARS,
    "news_articles": NEWS_ARTICLES,
    "news_payloads": NEWS_PAYLOADS,
    "quotes": QUOTES,
    "trades": TRADES,
    "predictions": PREDICTIONS,
    "model_registry": MODEL_REGISTRY,
    "index_members": INDEX_MEMBERS,
    "price_archives": PRICE_ARCHIVES,
    "monitor_history": MONITOR_HISTORY,
}

# Canonical tables ----------------------------------------------------------

BAR_COLUMNS = ["open", "high", "low", "close", "volume"]
STOCK_COLUMNS = ["date", "ticker", *BAR_COLUMNS]
STOCKS = table_schema(("date", DT), ("ticker", S), *[(c, D) for c in BAR_COLUMNS])

NEWS_COLUMNS = ["date", "ticker", "title", "article", "publisher", "url",
                "sentiment_score"]
NEWS = table_schema(("date", DT), ("ticker", S), ("title", S), ("article", S),
               ("publisher", S), ("url", S), ("sentiment_score", D))

# Feature vector order of the classifiers.
FEATURE_COLUMNS = [
    "return_1d", "return_3d", "return_5d", "return_10d", "return_21d",
    "sma_ratio_5_20", "sma_ratio_5_50", "sma_ratio_20_50",
    "price_vs_52w_high", "price_vs_52w_low",
    "volatility_5d", "volatility_21d", "volatility_ratio",
    "volume_ratio_5d", "volume_ratio_21d",
    "high_low_range", "close_open_diff",
    "rsi_14", "rsi_28", "macd", "macd_signal", "bb_position", "bb_width",
    "sentiment_mean", "sentiment_std", "news_count", "sentiment_momentum",
]
HELPER_COLUMNS = ["sma_5", "sma_20", "sma_50", "52w_high", "52w_low",
                  "volume_sma_5", "volume_sma_21"]
HORIZON_ROWS = {"target_1d": 1, "target_5d": 5, "target_21d": 21,
                "target_63d": 63, "target_252d": 252}
LABEL_COLUMNS = list(HORIZON_ROWS)
FEATURE_TABLE_COLUMNS = [*STOCK_COLUMNS, *HELPER_COLUMNS, *FEATURE_COLUMNS,
                         *LABEL_COLUMNS]

# Export names of the horizons, in horizon order.
HORIZON_EXPORT_NAMES = {"target_1d": "Next_day", "target_5d": "1_week",
                        "target_21d": "1_month", "target_63d": "3_months",
                        "target_252d": "1_year"}
