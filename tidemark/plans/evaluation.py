"""Jobs that evaluate logged scores: daily strategy returns, equity,
return metrics, the walk-forward calendar and per-window diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import backtest
from tidemark.plans.features import FEATURES_CTE, stored_features
from tidemark.plans.io import write_and_reload
from tidemark.plans.scoring import LABELLED_BODY, LABELLED_CTE, labelled_scores
from tidemark.sources.tables import read_table


def _daily_rows(spark: SparkSession, data_dir: str, threshold: float) -> DataFrame:
    return backtest.daily_rows(labelled_scores(spark, data_dir), threshold)


def daily_portfolio(spark: SparkSession, data_dir: str, threshold: float = 0.52) -> DataFrame:
    return backtest.daily_portfolio(_daily_rows(spark, data_dir, threshold))


def equity_curve(spark: SparkSession, data_dir: str, threshold: float = 0.52) -> DataFrame:
    return backtest.equity_curve(daily_portfolio(spark, data_dir, threshold))


def performance_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.52) -> DataFrame:
    return backtest.performance_metrics(
        backtest.long_returns(daily_portfolio(spark, data_dir, threshold)))


def backtest_summary(spark: SparkSession, data_dir: str, threshold: float = 0.52) -> DataFrame:
    return backtest.backtest_summary(performance_metrics(spark, data_dir, threshold))


def backtest_after_costs(spark: SparkSession, data_dir: str, threshold: float = 0.52) -> DataFrame:
    """Daily strategy returns per horizon net of quoted spreads."""
    rows = write_and_reload(spark, _daily_rows(spark, data_dir, threshold), "scored-days", global_order=False)
    return backtest.returns_after_costs(rows, backtest.cost_rates(read_table(spark, data_dir, "quotes")))


def walk_forward_windows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return backtest.walk_forward_windows(stored_features(spark, data_dir), n)


def window_diagnostics(spark: SparkSession, data_dir: str, n: int = 10,
                       threshold: float = 0.52) -> DataFrame:
    return backtest.window_diagnostics(_daily_rows(spark, data_dir, threshold),
                                       stored_features(spark, data_dir), n)


# DuckDB statements stating what the jobs above return.

DAILY_BODY = """,
daily_rows AS (
  SELECT *, CAST(confidence >= 0.52 AS INTEGER) AS signal FROM labelled
  WHERE next_return IS NOT NULL),
portfolio AS (
  SELECT horizon, date,
         coalesce(avg(next_return) FILTER (WHERE signal = 1), 0) AS strategy_return,
         avg(next_return) AS actual_return,
         count(*) FILTER (WHERE signal = 1) AS n_signals,
         avg(CAST(signal = label AS DOUBLE)) AS accuracy
  FROM daily_rows GROUP BY horizon, date)"""

DAILY_CTE = LABELLED_CTE + DAILY_BODY

DAILY_PORTFOLIO_SQL = f"WITH {DAILY_CTE}\nSELECT * FROM portfolio"

EQUITY_CURVE_SQL = f"""WITH {DAILY_CTE}
SELECT horizon, date,
       exp(sum(ln(1 + strategy_return)) OVER w) AS strategy_equity,
       exp(sum(ln(1 + actual_return)) OVER w) AS benchmark_equity
FROM portfolio
WINDOW w AS (PARTITION BY horizon ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

BACKTEST_AFTER_COSTS_SQL = f"""WITH {DAILY_CTE},
rates AS (
  SELECT ticker, avg((ask_price - bid_price) / ((ask_price + bid_price) / 2)) / 2 AS rate
  FROM (SELECT DISTINCT quote_id, ticker, bid_price, ask_price FROM quotes)
  WHERE bid_price > 0 AND ask_price >= bid_price AND NOT isnan(bid_price) AND NOT isnan(ask_price)
  GROUP BY ticker),
days AS (SELECT horizon, date, n_signals, row_number() OVER (PARTITION BY horizon ORDER BY date) AS day FROM portfolio),
weights AS (
  SELECT d.horizon, d.day, t.ticker, CASE WHEN r.signal = 1 THEN 1.0 / d.n_signals ELSE 0 END AS weight
  FROM days d JOIN (SELECT DISTINCT horizon, ticker FROM daily_rows) t ON t.horizon = d.horizon
  LEFT JOIN daily_rows r ON r.horizon = d.horizon AND r.date = d.date AND r.ticker = t.ticker),
changes AS (
  SELECT horizon, day, ticker,
         abs(weight - coalesce(lag(weight) OVER (PARTITION BY horizon, ticker ORDER BY day), 0)) AS change
  FROM weights),
costs AS (
  SELECT c.horizon, c.day, sum(change) AS turnover,
         sum(change * coalesce(r.rate, (SELECT avg(rate) FROM rates), 0)) AS cost
  FROM changes c LEFT JOIN rates r USING (ticker) GROUP BY c.horizon, c.day),
net AS (
  SELECT p.horizon, p.date, p.strategy_return AS gross_return, c.turnover, c.cost,
         p.strategy_return - c.cost AS net_return
  FROM portfolio p JOIN days d USING (horizon, date) JOIN costs c ON c.horizon = d.horizon AND c.day = d.day)
SELECT *, exp(sum(ln(1 + net_return)) OVER (PARTITION BY horizon ORDER BY date)) AS net_equity FROM net"""

METRICS_CTE = DAILY_CTE + """,
long AS (
  SELECT horizon, 'strategy' AS series, date, strategy_return AS r FROM portfolio
  UNION ALL SELECT horizon, 'benchmark', date, actual_return FROM portfolio),
eq AS (
  SELECT *, exp(sum(ln(1 + r)) OVER w) AS e FROM long
  WINDOW w AS (PARTITION BY horizon, series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
dd AS (
  SELECT *, (e - max(e) OVER w) / max(e) OVER w AS dd FROM eq
  WINDOW w AS (PARTITION BY horizon, series ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
agg AS (
  SELECT horizon, series, count(*) AS n_days, arg_max(e, date) AS last_e, min(dd) AS mdd,
         avg(r) AS mean_r, stddev_samp(r) AS sd, avg(CAST(r > 0 AS DOUBLE)) AS win
  FROM dd GROUP BY horizon, series),
metrics AS (
  SELECT horizon, series, n_days, round(last_e - 1, 4) AS total_return,
         round(CASE WHEN sd > 0 THEN mean_r / sd * sqrt(252) ELSE 0 END, 3) AS sharpe,
         round(mdd, 4) AS max_drawdown,
         round(CASE WHEN mdd <> 0 THEN (pow(last_e, 252.0 / n_days) - 1) / abs(mdd) ELSE 0 END, 3) AS calmar,
         round(win, 4) AS win_rate
  FROM agg)"""

PERFORMANCE_METRICS_SQL = f"WITH {METRICS_CTE}\nSELECT * FROM metrics"

BACKTEST_SUMMARY_SQL = f"""WITH {METRICS_CTE}
SELECT s.horizon, s.n_days,
       s.total_return AS strategy_total_return, s.sharpe AS strategy_sharpe,
       s.max_drawdown AS strategy_max_drawdown, s.calmar AS strategy_calmar,
       s.win_rate AS strategy_win_rate,
       b.total_return AS benchmark_total_return, b.sharpe AS benchmark_sharpe,
       b.max_drawdown AS benchmark_max_drawdown, b.calmar AS benchmark_calmar,
       b.win_rate AS benchmark_win_rate,
       round(s.total_return - b.total_return, 4) AS return_gap
FROM metrics s JOIN metrics b ON s.horizon = b.horizon AND s.series = 'strategy' AND b.series = 'benchmark'"""

CALENDAR_CTE = """
cal0 AS (SELECT date, count(*) AS rows FROM features GROUP BY date),
cal AS (
  SELECT date, rows, row_number() OVER (ORDER BY date) - 1 AS pos,
         coalesce(sum(rows) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rows_before,
         count(*) OVER () AS d
  FROM cal0),
calw AS (
  SELECT *, d // 11 AS size,
         CASE WHEN d // 11 > 0 AND 11 - ceil((d - pos) / (d // 11)) BETWEEN 1 AND 10
              THEN CAST(11 - ceil((d - pos) / (d // 11)) AS INTEGER) END AS wk
  FROM cal)"""

WALK_FORWARD_WINDOWS_SQL = f"""WITH {FEATURES_CTE}, {CALENDAR_CTE}
SELECT wk AS "window", min(date) AS test_from, max(date) AS test_to, CAST(count(*) AS INTEGER) AS test_dates,
       CAST(min(rows_before) AS BIGINT) AS train_rows, CAST(sum(rows) AS BIGINT) AS test_rows,
       min(rows_before) < 1000 AS skipped
FROM calw WHERE wk IS NOT NULL GROUP BY wk"""

WINDOW_DIAGNOSTICS_SQL = f"""WITH {FEATURES_CTE}, {LABELLED_BODY}{DAILY_BODY}, {CALENDAR_CTE},
bounds AS (
  SELECT wk, min(pos) AS start_pos, least(min(pos) + min(size), min(d) - 1) AS end_pos
  FROM calw WHERE wk IS NOT NULL GROUP BY wk),
months AS (
  SELECT b.wk, strftime(s.date, '%Y-%m') AS start_month, strftime(e.date, '%Y-%m') AS end_month
  FROM bounds b JOIN cal s ON s.pos = b.start_pos JOIN cal e ON e.pos = b.end_pos),
per_day AS (
  SELECT r.horizon, c.wk, r.date, count(*) AS n,
         count(*) FILTER (WHERE r.signal = r.label) AS hits,
         count(*) FILTER (WHERE r.signal = 1) AS sigs
  FROM daily_rows r JOIN calw c USING (date) WHERE c.wk IS NOT NULL
  GROUP BY r.horizon, c.wk, r.date)
SELECT p.horizon, p.wk AS "window", CAST(sum(n) AS BIGINT) AS rows, sum(hits) / sum(n) AS accuracy,
       avg(sigs) AS signals_per_day, m.start_month, m.end_month
FROM per_day p JOIN months m USING (wk)
GROUP BY p.horizon, p.wk, m.start_month, m.end_month"""
