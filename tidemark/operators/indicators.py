"""Technical indicators and direction labels per ticker series.

Every column is a built-in window expression over one window order
(ticker, then date), so Spark evaluates them after a single shuffle by
ticker with no Python in the plan. Rows are counted, not days; a rolling
value needs all of its rows present and non-null. Input bars must have a
non-null close (the stocks table guarantees a positive one), which lets
close-based guards use the row position instead of a sliding count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ratio
from tidemark.functions.windows import (rolling, rolling_count_guard, series_window,
                                        with_emas, with_rolling_extreme)
from tidemark.schemas import HORIZON_ROWS

RETURN_LAGS = (1, 3, 5, 10, 21)
SMA_WINDOWS = (5, 20, 50)
RSI_PERIODS = (14, 28)
BAND_WIDTH_EPS = 1e-9


def add_returns(df: DataFrame, key: str = "ticker", order: str = "date") -> DataFrame:
    """return_{n}d = close / close n rows back - 1."""
    w = series_window(key, order)
    return df.withColumns({
        f"return_{n}d": ratio(F.col("close"), F.lag("close", n).over(w)) - 1
        for n in RETURN_LAGS})


def add_candle_shape(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "high_low_range": ratio(F.col("high") - F.col("low"), F.col("close")),
        "close_open_diff": ratio(F.col("close") - F.col("open"), F.col("open")),
    })


def add_moving_averages(df: DataFrame, key: str = "ticker", order: str = "date") -> DataFrame:
    """Simple moving averages of close and volume, their ratios and the
    252-row high and low of close."""
    w = series_window(key, order)
    df = df.withColumns({f"sma_{n}": rolling(F.avg, "close", n, w, first_valid_row=1)
                         for n in SMA_WINDOWS})
    df = df.withColumns({
        "sma_ratio_5_20": ratio("sma_5", "sma_20"),
        "sma_ratio_5_50": ratio("sma_5", "sma_50"),
        "sma_ratio_20_50": ratio("sma_20", "sma_50"),
        "volume_sma_5": F.when(rolling_count_guard("volume", 5, w),
                               F.avg("volume").over(w.rowsBetween(-4, 0))),
        "volume_sma_21": F.when(rolling_count_guard("volume", 21, w),
                                F.avg("volume").over(w.rowsBetween(-20, 0))),
    })
    df = with_rolling_extreme(df, "close", 252, "52w_high", "max", key, order)
    df = with_rolling_extreme(df, "close", 252, "52w_low", "min", key, order)
    return df.withColumns({
        "price_vs_52w_high": ratio("close", "52w_high"),
        "price_vs_52w_low": ratio("close", "52w_low"),
        "volume_ratio_5d": ratio("volume", "volume_sma_5"),
        "volume_ratio_21d": ratio("volume", "volume_sma_21"),
    })


def add_volatility(df: DataFrame, key: str = "ticker", order: str = "date") -> DataFrame:
    """Sample std of return_1d over 5 and 21 rows and Bollinger bands
    (20-row mean close plus or minus two sample std). Needs return_1d."""
    w = series_window(key, order)
    m = rolling(F.avg, "close", 20, w, first_valid_row=1)
    s = rolling(F.stddev_samp, "close", 20, w, first_valid_row=1)
    df = df.withColumns({
        "volatility_5d": rolling(F.stddev_samp, "return_1d", 5, w, first_valid_row=2),
        "volatility_21d": rolling(F.stddev_samp, "return_1d", 21, w, first_valid_row=2),
        "__bb_mid": m, "__bb_sd": s,
    })
    upper = F.col("__bb_mid") + 2 * F.col("__bb_sd")
    lower = F.col("__bb_mid") - 2 * F.col("__bb_sd")
    return df.withColumns({
        "volatility_ratio": ratio("volatility_5d", "volatility_21d"),
        "bb_position": ratio(F.col("close") - lower, upper - lower + BAND_WIDTH_EPS),
        "bb_width": ratio(upper - lower, F.col("__bb_mid")),
    }).drop("__bb_mid", "__bb_sd")


def add_rsi(df: DataFrame, key: str = "ticker", order: str = "date") -> DataFrame:
    """RSI with simple rolling means of gains and losses; null when the
    mean loss is 0, so a window without a loss gives null, not 100."""
    w = series_window(key, order)
    delta = F.col("close") - F.lag("close", 1).over(w)
    df = df.withColumn("__delta", delta).withColumns({
        "__gain": F.when(F.col("__delta") > 0, F.col("__delta"))
                   .when(F.col("__delta").isNotNull(), F.lit(0.0)),
        "__loss": F.when(F.col("__delta") < 0, -F.col("__delta"))
                   .when(F.col("__delta").isNotNull(), F.lit(0.0)),
    })
    for p in RSI_PERIODS:
        g = rolling(F.avg, "__gain", p, w, first_valid_row=2)
        loss = rolling(F.avg, "__loss", p, w, first_valid_row=2)
        df = df.withColumn(f"rsi_{p}", F.when(loss != 0, 100 - 100 / (1 + g / loss)))
    return df.drop("__delta", "__gain", "__loss")


def add_macd(df: DataFrame, key: str = "ticker", order: str = "date") -> DataFrame:
    """macd = EMA12 - EMA26 of close; macd_signal = EMA9 of macd, both the
    adjusted EMA from the first row of the series."""
    df = with_emas(df, [("close", 12, "__ema12"), ("close", 26, "__ema26")], key, order)
    df = df.withColumn("macd", F.col("__ema12") - F.col("__ema26")).drop("__ema12", "__ema26")
    return with_emas(df, [("macd", 9, "macd_signal")], key, order)


def add_direction_labels(df: DataFrame, key: str = "ticker", order: str = "date") -> DataFrame:
    """target_{n}d = 1 when close n rows later is strictly higher, else 0;
    ties and the last n rows (unknown future) are 0."""
    w = series_window(key, order)
    return df.withColumns({
        name: F.when(F.lead("close", n).over(w) > F.col("close"), 1).otherwise(0).cast("int")
        for name, n in HORIZON_ROWS.items()})


def add_price_features_fused(df: DataFrame, key: str = "ticker", order: str = "date",
                             with_labels: bool = False) -> DataFrame:
    """All 23 price features and the 7 helper columns (plus the direction
    labels with ``with_labels``, and sentiment momentum when the frame has
    ``sentiment_mean``), arranged so that
    independent window expressions share a pass: one pass over the raw
    bars, the block passes of the 252-row extremes and of the EMAs, one
    pass over the derived returns and gains, and the final EMA pass.
    Fewer window operators means fewer buffered copies of each series."""
    w = series_window(key, order)
    n = "__rn"
    df = df.withColumn(n, F.row_number().over(w))
    rn = F.col(n)

    def guard(size: int, first_valid_row: int = 1):
        return rn >= size + first_valid_row - 1

    def frame(size: int):
        return w.rowsBetween(1 - size, 0)

    running = w.rowsBetween(Window.unboundedPreceding, 0)
    extra = {name: F.when(F.lead("close", k).over(w) > F.col("close"), 1).otherwise(0).cast("int")
             for name, k in HORIZON_ROWS.items()} if with_labels else {}
    if "sentiment_mean" in df.columns:
        extra["sentiment_momentum"] = F.coalesce(
            F.col("sentiment_mean") - F.when(guard(5), F.avg("sentiment_mean").over(frame(5))),
            F.lit(0.0))
    # Pass 1: everything that reads only the bar columns.
    df = df.withColumns({
        **extra,
        **{f"__lag{k}": F.lag("close", k).over(w) for k in RETURN_LAGS},
        **{f"sma_{k}": F.when(guard(k), F.avg("close").over(frame(k))) for k in SMA_WINDOWS},
        "__bb_sd": F.when(guard(20), F.stddev_samp("close").over(frame(20))),
        "__vol_cnt": F.sum(F.when(F.col("volume").isNotNull(), 1).otherwise(0)).over(running),
        "__vavg5": F.avg("volume").over(frame(5)),
        "__vavg21": F.avg("volume").over(frame(21)),
    })
    df = df.withColumns({
        **{f"return_{k}d": ratio(F.col("close"), F.col(f"__lag{k}")) - 1 for k in RETURN_LAGS},
        "__delta": F.col("close") - F.col("__lag1"),
    }).withColumns({
        "__gain": F.when(F.col("__delta") > 0, F.col("__delta"))
                   .when(F.col("__delta").isNotNull(), F.lit(0.0)),
        "__loss": F.when(F.col("__delta") < 0, -F.col("__delta"))
                   .when(F.col("__delta").isNotNull(), F.lit(0.0)),
    })
    # Block passes: prefix and suffix extremes over aligned 252-row blocks.
    span = 252
    df = df.withColumn("__xb", F.floor((rn - 1) / span))
    head = Window.partitionBy(key, "__xb").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    tail = Window.partitionBy(key, "__xb").orderBy(F.col(order).desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    df = df.withColumns({"__pre_hi": F.max("close").over(head), "__pre_lo": F.min("close").over(head)})
    df = df.withColumns({"__suf_hi": F.max("close").over(tail), "__suf_lo": F.min("close").over(tail)})
    # EMA block pass for the two close EMAs.
    df = _ema_local(df, [("close", 12, "__e12"), ("close", 26, "__e26")], key, order, n)
    # Pass 2: windows over derived columns, lagged block values, EMA carries.
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    at_end = (rn - 1) % _EMA_BLOCK == _EMA_BLOCK - 1
    df = df.withColumns({
        "volatility_5d": F.when(guard(5, 2), F.stddev_samp("return_1d").over(frame(5))),
        "volatility_21d": F.when(guard(21, 2), F.stddev_samp("return_1d").over(frame(21))),
        **{f"__g{p}": F.when(guard(p, 2), F.avg("__gain").over(frame(p))) for p in RSI_PERIODS},
        **{f"__l{p}": F.when(guard(p, 2), F.avg("__loss").over(frame(p))) for p in RSI_PERIODS},
        "__vc5": F.lag("__vol_cnt", 5).over(w), "__vc21": F.lag("__vol_cnt", 21).over(w),
        "__lag_hi": F.lag("__suf_hi", span - 1).over(w), "__lag_lo": F.lag("__suf_lo", span - 1).over(w),
        **{f"{o}_c": F.coalesce(F.last(F.when(at_end, F.col(f"{o}_l")), ignorenulls=True).over(before),
                                F.lit(0.0)) for o in ("__e12", "__e26")},
    })
    full = (rn - 1) % span == span - 1
    df = df.withColumns({
        "52w_high": F.when(rn >= span, F.when(full, F.col("__pre_hi"))
                           .otherwise(F.greatest("__lag_hi", "__pre_hi"))),
        "52w_low": F.when(rn >= span, F.when(full, F.col("__pre_lo"))
                          .otherwise(F.least("__lag_lo", "__pre_lo"))),
        "volume_sma_5": F.when((rn >= 5) & (F.col("__vol_cnt") - F.coalesce("__vc5", F.lit(0)) == 5),
                               F.col("__vavg5")),
        "volume_sma_21": F.when((rn >= 21) & (F.col("__vol_cnt") - F.coalesce("__vc21", F.lit(0)) == 21),
                                F.col("__vavg21")),
        "macd": _ema_value("__e12", 12, n) - _ema_value("__e26", 26, n),
        **{f"rsi_{p}": F.when(F.col(f"__l{p}") != 0,
                              100 - 100 / (1 + F.col(f"__g{p}") / F.col(f"__l{p}"))) for p in RSI_PERIODS},
    })
    upper = F.col("sma_20") + 2 * F.col("__bb_sd")
    lower = F.col("sma_20") - 2 * F.col("__bb_sd")
    df = df.withColumns({
        "sma_ratio_5_20": ratio("sma_5", "sma_20"),
        "sma_ratio_5_50": ratio("sma_5", "sma_50"),
        "sma_ratio_20_50": ratio("sma_20", "sma_50"),
        "price_vs_52w_high": ratio("close", "52w_high"),
        "price_vs_52w_low": ratio("close", "52w_low"),
        "volume_ratio_5d": ratio("volume", "volume_sma_5"),
        "volume_ratio_21d": ratio("volume", "volume_sma_21"),
        "volatility_ratio": ratio("volatility_5d", "volatility_21d"),
        "bb_position": ratio(F.col("close") - lower, upper - lower + BAND_WIDTH_EPS),
        "bb_width": ratio(upper - lower, F.col("sma_20")),
        "high_low_range": ratio(F.col("high") - F.col("low"), F.col("close")),
        "close_open_diff": ratio(F.col("close") - F.col("open"), F.col("open")),
    })
    # Final EMA passes: the signal line of macd.
    df = _ema_local(df, [("macd", 9, "__e9")], key, order, n)
    df = df.withColumn("__e9_c", F.coalesce(
        F.last(F.when(at_end, F.col("__e9_l")), ignorenulls=True).over(before), F.lit(0.0)))
    df = df.withColumn("macd_signal", _ema_value("__e9", 9, n))
    return df.drop(*[c for c in df.columns if c.startswith("__")])


# One block size for all EMAs of the feature plan (spans 9, 12 and 26).
_EMA_BLOCK = 520


def _ema_local(df: DataFrame, specs, key: str, order: str, n: str) -> DataFrame:
    """Block-local part L of each EMA: beta^j * running sum of x * beta^-j
    within the row's block."""
    j = (F.col(n) - 1) % _EMA_BLOCK
    df = df.withColumn("__eg", F.floor((F.col(n) - 1) / _EMA_BLOCK))
    wb = Window.partitionBy(key, "__eg").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({
        f"{out}_l": F.pow(F.lit(_beta(span)), j)
        * F.sum(F.col(x) * F.pow(F.lit(_beta(span)), -j)).over(wb)
        for x, span, out in specs})


def _beta(span: float) -> float:
    return 1.0 - 2.0 / (span + 1.0)


def _ema_value(out: str, span: float, n: str):
    beta = _beta(span)
    j = (F.col(n) - 1) % _EMA_BLOCK
    return ((F.col(f"{out}_l") + F.pow(F.lit(beta), j + 1) * F.col(f"{out}_c"))
            * (1.0 - beta) / (1.0 - F.pow(F.lit(beta), F.col(n))))
