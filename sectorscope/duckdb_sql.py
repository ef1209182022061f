"""Independent DuckDB statements of what the queries return.

Each constant is plain SQL over views named after the landed tables
(``daily_bars``, ``instruments``, ``sectors``, ``snapshot_lines``,
``fetch_attempts``).  They restate the definitions with SQL window and
group semantics, written separately from the Spark code, and the tests run
both and compare.  Rounding to d decimals is ``round_even(x * 10^d, 0) /
10^d + 0.0``, the scaled-binary half-even rule with -0.0 folded to 0.0.
"""

from __future__ import annotations

# NaN is tested through its text form: DuckDB's isnan() misses NaN values read
# from some Parquet files, while their VARCHAR spelling is always 'nan'.

# Current version of every bar, bad values as NULL.
CURRENT_BARS = """
cur AS (
  SELECT ticker, trade_date,
         CASE WHEN (CAST(open AS VARCHAR) ILIKE '%nan') THEN NULL ELSE open END AS open,
         CASE WHEN (CAST(high AS VARCHAR) ILIKE '%nan') THEN NULL ELSE high END AS high,
         CASE WHEN (CAST(low AS VARCHAR) ILIKE '%nan') THEN NULL ELSE low END AS low,
         CASE WHEN (CAST(close AS VARCHAR) ILIKE '%nan') OR close <= 0 THEN NULL ELSE close END AS close,
         CASE WHEN volume < 0 THEN NULL ELSE volume END AS volume,
         CASE WHEN (CAST(dividends AS VARCHAR) ILIKE '%nan') THEN NULL ELSE dividends END AS dividends,
         CASE WHEN (CAST(stock_splits AS VARCHAR) ILIKE '%nan') THEN NULL ELSE stock_splits END AS stock_splits,
         fetched_at
  FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC) AS rn
        FROM daily_bars) v
  WHERE rn = 1
)"""


def _indicator_ctes(source: str, key: str) -> str:
    """Indicator CTEs ``i1``..``i3`` over a source CTE keyed by ``key``."""
    w = f"PARTITION BY {key} ORDER BY trade_date"
    def frame(n: int) -> str:
        return f"({w} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    def full(agg: str, col: str, n: int) -> str:
        return f"CASE WHEN count({col}) OVER {frame(n)} = {n} THEN {agg}({col}) OVER {frame(n)} END"
    return f"""
i1 AS (
  SELECT *,
         {full('avg', 'close', 5)} AS ma_5,
         {full('avg', 'close', 20)} AS ma_20,
         {full('avg', 'close', 25)} AS ma_25,
         {full('avg', 'close', 75)} AS ma_75,
         {full('avg', 'volume', 5)} AS vol_ma_5,
         {full('stddev_samp', 'close', 20)} AS sd_20,
         close - lag(close) OVER ({w}) AS delta,
         (close / lag(close) OVER ({w}) - 1) * 100 AS change_pct
  FROM {source}
),
i2 AS (
  SELECT *,
         CASE WHEN count(*) OVER {frame(14)} = 14
              THEN avg(CASE WHEN delta > 0 THEN delta ELSE 0 END) OVER {frame(14)} END AS avg_gain,
         CASE WHEN count(*) OVER {frame(14)} = 14
              THEN avg(CASE WHEN delta < 0 THEN -delta ELSE 0 END) OVER {frame(14)} END AS avg_loss
  FROM i1
),
i3 AS (
  SELECT *,
         (close - ma_5) / ma_5 * 100 AS dev_5,
         (close - ma_25) / ma_25 * 100 AS dev_25,
         (close - ma_75) / ma_75 * 100 AS dev_75,
         CASE WHEN avg_loss > 0 THEN 100 - 100 / (1 + avg_gain / avg_loss)
              WHEN avg_loss = 0 AND avg_gain > 0 THEN 100.0 END AS rsi,
         ma_20 AS bb_mid,
         ma_20 + 2 * sd_20 AS bb_upper,
         ma_20 - 2 * sd_20 AS bb_lower,
         CASE WHEN close IS NULL OR sd_20 IS NULL THEN NULL
              WHEN 4 * sd_20 = 0 THEN 0.0
              ELSE (close - (ma_20 - 2 * sd_20)) / ((ma_20 + 2 * sd_20) - (ma_20 - 2 * sd_20)) END AS pct_b,
         CASE WHEN vol_ma_5 = 0 THEN 0.0 ELSE volume / vol_ma_5 END AS volume_ratio
  FROM i2
)"""


def _r(expr: str, d: int) -> str:
    return f"(round_even(({expr}) * {10 ** d}, 0) / {10 ** d} + 0.0)"


AS_OF = "(SELECT max(trade_date) FROM daily_bars)"
LOOKBACK = f"trade_date > {AS_OF} - INTERVAL 24 MONTH AND trade_date <= {AS_OF}"

TECHNICAL_INDICATORS_SQL = f"""
WITH {CURRENT_BARS}, {_indicator_ctes('cur', 'ticker')}
SELECT ticker, trade_date, close, volume, ma_5, ma_20, ma_25, ma_75, dev_5, dev_25, dev_75, delta,
       avg_gain, avg_loss, rsi, sd_20, bb_mid, bb_upper, bb_lower, pct_b, vol_ma_5, volume_ratio, change_pct
FROM i3
"""


def _indicator_projection(cols: str) -> str:
    return f"SELECT {cols} FROM ({TECHNICAL_INDICATORS_SQL}) t"


MOVING_AVERAGES_SQL = _indicator_projection("ticker, trade_date, ma_5, ma_20, ma_25, ma_75, vol_ma_5")
MA_DEVIATION_SQL = _indicator_projection("ticker, trade_date, dev_5, dev_25, dev_75")
PRICE_DELTA_SQL = _indicator_projection("ticker, trade_date, delta")
AVG_GAIN_LOSS_SQL = _indicator_projection("ticker, trade_date, avg_gain, avg_loss")
RSI_14_SQL = _indicator_projection("ticker, trade_date, rsi")
ROLLING_STDDEV_20_SQL = _indicator_projection("ticker, trade_date, sd_20")
BOLLINGER_BANDS_SQL = _indicator_projection("ticker, trade_date, bb_mid, bb_upper, bb_lower")
BOLLINGER_PCT_B_SQL = _indicator_projection("ticker, trade_date, pct_b")
VOLUME_RATIO_5_SQL = _indicator_projection("ticker, trade_date, volume_ratio")
DAILY_CHANGE_PCT_SQL = _indicator_projection("ticker, trade_date, change_pct")

BARS_SCAN_SQL = """
SELECT b.ticker, i.code, b.trade_date,
       CASE WHEN (CAST(b.open AS VARCHAR) ILIKE '%nan') THEN NULL ELSE b.open END AS open,
       CASE WHEN (CAST(b.high AS VARCHAR) ILIKE '%nan') THEN NULL ELSE b.high END AS high,
       CASE WHEN (CAST(b.low AS VARCHAR) ILIKE '%nan') THEN NULL ELSE b.low END AS low,
       CASE WHEN (CAST(b.close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE b.close END AS close,
       b.volume, b.dividends, b.stock_splits, b.fetched_at
FROM daily_bars b
LEFT JOIN (SELECT ticker, min(code) AS code FROM instruments GROUP BY ticker) i ON b.ticker = i.ticker
"""

BARS_BY_SYMBOL_SQL = """
WITH newest AS (
    SELECT DISTINCT ticker, trade_date, close, volume FROM daily_bars b
    WHERE fetched_at = (SELECT max(fetched_at) FROM daily_bars o WHERE o.ticker = b.ticker AND o.trade_date = b.trade_date)
)
SELECT i.code, n.ticker AS symbol, n.trade_date,
       CASE WHEN (CAST(n.close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE n.close END AS close, n.volume
FROM newest n JOIN (SELECT DISTINCT code FROM instruments) i ON n.ticker = i.code || '.T'
"""

LOOKBACK_WINDOW_SQL = f"""
WITH {CURRENT_BARS}
SELECT ticker, trade_date, open, high, low, close, volume, dividends, stock_splits
FROM cur WHERE {LOOKBACK}
"""

COMPLETE = """open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND volume IS NOT NULL AND dividends IS NOT NULL AND stock_splits IS NOT NULL
  AND ma_5 IS NOT NULL AND ma_20 IS NOT NULL AND ma_25 IS NOT NULL AND ma_75 IS NOT NULL
  AND dev_5 IS NOT NULL AND dev_25 IS NOT NULL AND dev_75 IS NOT NULL AND delta IS NOT NULL
  AND avg_gain IS NOT NULL AND avg_loss IS NOT NULL AND rsi IS NOT NULL AND sd_20 IS NOT NULL
  AND bb_mid IS NOT NULL AND bb_upper IS NOT NULL AND bb_lower IS NOT NULL AND pct_b IS NOT NULL
  AND vol_ma_5 IS NOT NULL AND volume_ratio IS NOT NULL AND change_pct IS NOT NULL"""

DROP_INCOMPLETE_SQL = f"""
WITH {CURRENT_BARS}, lb AS (SELECT * FROM cur WHERE {LOOKBACK}), {_indicator_ctes('lb', 'ticker')}
SELECT ticker, trade_date, close, rsi, pct_b, dev_75 FROM i3 WHERE {COMPLETE}
"""

TAIL_PER_SERIES_SQL = f"""
WITH {CURRENT_BARS}, lb AS (SELECT * FROM cur WHERE {LOOKBACK}), {_indicator_ctes('lb', 'ticker')}
SELECT ticker, trade_date, pos FROM (
  SELECT ticker, trade_date, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS pos
  FROM i3 WHERE {COMPLETE}) t
WHERE pos <= 250
"""

UNIVERSE_BARS = f"""
ub AS (
  SELECT c.*, i.code, s.sector_code, s.sector_name
  FROM cur c
  JOIN (SELECT ticker, min(code) AS code, arg_min(sector_code, code) AS sector_code FROM instruments GROUP BY ticker) i
    ON c.ticker = i.ticker
  JOIN sectors s ON i.sector_code = s.sector_code
  WHERE {LOOKBACK}
)"""

SNAPSHOT_SQL = f"""
WITH {CURRENT_BARS}, {UNIVERSE_BARS}, {_indicator_ctes('ub', 'code')},
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY trade_date DESC) AS rn
                 FROM i3 WHERE {COMPLETE}) t WHERE rn <= 250
)
SELECT code, sector_name AS sector, trade_date,
       {_r('close', 1)} AS price, {_r('change_pct', 2)} AS change_pct,
       {_r('dev_5', 2)} AS dev_5, {_r('dev_25', 2)} AS dev_25, {_r('dev_75', 2)} AS dev_75,
       {_r('rsi', 1)} AS rsi, {_r('pct_b', 2)} AS pct_b, {_r('volume_ratio', 2)} AS volume_ratio,
       CAST({AS_OF} AS TIMESTAMP) + INTERVAL 15 HOUR + INTERVAL 40 MINUTE AS updated_at
FROM kept
"""

ATTACH_SECTOR_SQL = f"""
WITH {CURRENT_BARS}
SELECT i.code, s.sector_code, s.sector_name AS sector, c.trade_date,
       (SELECT CASE WHEN CAST(b.close AS VARCHAR) ILIKE '%nan' THEN NULL ELSE b.close END FROM daily_bars b
        WHERE b.ticker = c.ticker AND b.trade_date = c.trade_date AND b.fetched_at = c.fetched_at LIMIT 1) AS close
FROM cur c
JOIN (SELECT ticker, min(code) AS code, arg_min(sector_code, code) AS sector_code FROM instruments GROUP BY ticker) i
  ON c.ticker = i.ticker
JOIN sectors s ON i.sector_code = s.sector_code
"""

INSTRUMENT_UNIVERSE_SQL = """
SELECT i.code, i.ticker, i.sector_code, s.sector_name,
       s.sector_code IS NOT NULL AS in_universe,
       i.listed_on <= DATE '2026-12-30' AND (i.delisted_on IS NULL OR i.delisted_on > DATE '2026-12-30') AS listed
FROM instruments i LEFT JOIN sectors s ON i.sector_code = s.sector_code
"""

SKIPPED_SERIES_SQL = f"""
WITH {CURRENT_BARS}, {UNIVERSE_BARS}, {_indicator_ctes('ub', 'code')},
counts AS (SELECT code, count(*) AS n_bars, count(*) FILTER (WHERE {COMPLETE}) AS n_complete FROM i3 GROUP BY code),
univ AS (SELECT DISTINCT i.code FROM instruments i JOIN sectors s ON i.sector_code = s.sector_code)
SELECT u.code, CAST(coalesce(c.n_bars, 0) AS BIGINT) AS n_bars, CAST(coalesce(c.n_complete, 0) AS BIGINT) AS n_complete
FROM univ u LEFT JOIN counts c ON u.code = c.code
WHERE coalesce(c.n_complete, 0) = 0
"""

SNAPSHOT_ORDER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trade_date DESC, code DESC) AS BIGINT) AS pos, code, trade_date
FROM ({SNAPSHOT_SQL}) s
"""

SNAPSHOT_ROW_COUNT_SQL = f"""
SELECT sector, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT code) AS BIGINT) AS n_codes
FROM ({SNAPSHOT_SQL}) s GROUP BY sector
UNION ALL
SELECT NULL, CAST(count(*) AS BIGINT), CAST(count(DISTINCT code) AS BIGINT) FROM ({SNAPSHOT_SQL}) s
"""

STATUS = """CASE WHEN rsi >= 70 OR pct_b > 1 THEN 'overheated'
            WHEN rsi <= 30 OR pct_b < 0 THEN 'undervalued' ELSE 'normal' END"""
DIRECTION = """CASE WHEN change_pct > 0 THEN 'up' WHEN change_pct < 0 THEN 'down' WHEN change_pct = 0 THEN 'flat' END"""

TODAYS_SIGNALS_SQL = f"""
WITH snap AS ({SNAPSHOT_SQL}),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY trade_date DESC) AS rn FROM snap) t
           WHERE rn = 1)
SELECT code, sector, trade_date, (SELECT max(trade_date) FROM latest) AS report_date, change_pct,
       {DIRECTION} AS direction, rsi, pct_b, {STATUS} AS status
FROM latest
"""

SECTOR_MEAN_INDICATORS_SQL = f"""
SELECT i.sector_code, s.sector, s.trade_date, CAST(count(*) AS BIGINT) AS n_codes,
       avg(s.change_pct) AS avg_change_pct, avg(s.rsi) AS avg_rsi, avg(s.pct_b) AS avg_pct_b, avg(s.dev_25) AS avg_dev_25
FROM ({SNAPSHOT_SQL}) s JOIN instruments i ON s.code = i.code
GROUP BY i.sector_code, s.sector, s.trade_date
"""

# ---------------------------------------------------------------- archive

_KEYS = {
    "code": "コード",
    "sector": "セクター名",
    "trade_date": "日付",
    "price": "現在値",
    "change_pct": "前日比(%)",
    "dev_5": "短期(5日乖離)",
    "dev_25": "中期(25日乖離)",
    "dev_75": "長期(75日乖離)",
    "rsi": "RSI",
    "pct_b": "BB%B(過熱)",
    "volume_ratio": "出来高倍率",
    "updated_at": "更新日時",
}


def _field(name: str) -> str:
    return f"json_extract_string(j, '$.\"{_KEYS[name]}\"')"


def _num(name: str) -> str:
    raw = _field(name)
    return f"CASE WHEN (CAST(TRY_CAST({raw} AS DOUBLE) AS VARCHAR) ILIKE '%nan') THEN NULL ELSE TRY_CAST({raw} AS DOUBLE) END"


# Bare NaN is not JSON; it is rewritten to null before DuckDB parses the line.
PARSED_LINES = f"""
cleaned AS (
  SELECT line_id, run_id, regexp_replace(body, ':\\s*NaN\\s*([,}}])', ': null\\1', 'g') AS t FROM snapshot_lines
),
lines AS (
  SELECT line_id, run_id, ok, CASE WHEN ok THEN t END AS j
  FROM (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS ok FROM cleaned) c
),
parsed AS (
  SELECT line_id, run_id,
         CASE WHEN NOT ok THEN 'malformed'
              WHEN {_field('trade_date')} IS NULL THEN 'missing_date' END AS problem,
         {_field('code')} AS code, {_field('sector')} AS sector,
         TRY_CAST(TRY_STRPTIME({_field('trade_date')}, '%Y-%m-%d') AS DATE) AS trade_date,
         {_num('price')} AS price, {_num('change_pct')} AS change_pct, {_num('dev_5')} AS dev_5,
         {_num('dev_25')} AS dev_25, {_num('dev_75')} AS dev_75, {_num('rsi')} AS rsi, {_num('pct_b')} AS pct_b,
         {_num('volume_ratio')} AS volume_ratio,
         TRY_STRPTIME({_field('updated_at')}, '%Y-%m-%d %H:%M') AS updated_at
  FROM lines
),
recs AS (SELECT * EXCLUDE (problem) FROM parsed WHERE problem IS NULL),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code, trade_date
                                 ORDER BY updated_at IS NULL DESC, updated_at DESC, line_id DESC) AS rn
    FROM recs) t WHERE rn = 1
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY trade_date DESC) AS rn FROM dedup) t WHERE rn = 1
)"""

SNAPSHOT_ARCHIVE_LOAD_SQL = f"""
WITH {PARSED_LINES}
SELECT line_id, run_id, code, sector, trade_date, price, change_pct, dev_5, dev_25, dev_75, rsi, pct_b,
       volume_ratio, updated_at FROM recs
"""

DEDUP_LATEST_SQL = f"""
WITH {PARSED_LINES}
SELECT code, trade_date, sector, price, change_pct, rsi, pct_b, updated_at, line_id FROM dedup
"""

LATEST_PER_SERIES_SQL = f"""
WITH {PARSED_LINES}
SELECT code, trade_date, sector, price, change_pct, rsi, pct_b, volume_ratio FROM latest
"""

CLASSIFY_SIGNAL_SQL = f"""
WITH {PARSED_LINES}
SELECT code, trade_date, rsi, pct_b, {STATUS} AS status FROM dedup
"""

OVERHEATED_FILTER_SQL = f"""
WITH {PARSED_LINES}
SELECT code, sector, trade_date, rsi, pct_b FROM latest WHERE rsi >= 70 OR pct_b > 1
"""

SIGNAL_PANEL_SQL = f"""
WITH {PARSED_LINES}
SELECT CAST(row_number() OVER (ORDER BY code) AS BIGINT) AS pos, code, sector, trade_date,
       (SELECT max(trade_date) FROM latest) AS report_date, change_pct, {DIRECTION} AS direction,
       rsi, pct_b, {STATUS} AS status
FROM latest
"""

SECTOR_REPORT_JOB_SQL = f"""
WITH {PARSED_LINES}
SELECT code, sector, trade_date, (SELECT max(trade_date) FROM latest) AS report_date, change_pct,
       {DIRECTION} AS direction, rsi, pct_b, {STATUS} AS status
FROM latest
"""

REPORT_DATE_SQL = f"""
WITH {PARSED_LINES}
SELECT max(trade_date) AS report_date, strftime(max(trade_date), '%Y-%m-%d') AS report_text
FROM recs HAVING max(trade_date) IS NOT NULL
"""

AXIS = """
axis AS (
  SELECT trade_date, CAST(row_number() OVER (ORDER BY trade_date) AS BIGINT) AS axis_pos
  FROM (SELECT DISTINCT trade_date FROM dedup WHERE trade_date IS NOT NULL ORDER BY trade_date DESC LIMIT 300) t
),
grid AS (
  SELECT c.code, l.sector, a.trade_date, a.axis_pos, d.price
  FROM (SELECT DISTINCT code FROM dedup) c
  CROSS JOIN axis a
  JOIN latest l ON l.code IS NOT DISTINCT FROM c.code
  LEFT JOIN dedup d ON d.code IS NOT DISTINCT FROM c.code AND d.trade_date = a.trade_date
),
based AS (
  SELECT *, max(CASE WHEN axis_pos = 1 THEN price END) OVER (PARTITION BY code) AS base FROM grid
),
idx AS (
  SELECT code, sector, trade_date, axis_pos,
         CASE WHEN base IS NULL OR base = 0 THEN NULL ELSE {r} END AS index_val
  FROM based
),
filled AS (
  SELECT *, last_value(index_val IGNORE NULLS) OVER (PARTITION BY code ORDER BY trade_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS index_filled
  FROM idx
)""".replace("{r}", _r("price / base * 100", 2))

RECENT_DATES_SQL = f"WITH {PARSED_LINES}, {AXIS} SELECT trade_date, axis_pos FROM axis"
ALIGN_CALENDAR_SQL = f"WITH {PARSED_LINES}, {AXIS} SELECT code, trade_date, price FROM grid"
REBASE_INDEX_SQL = f"WITH {PARSED_LINES}, {AXIS} SELECT code, trade_date, index_val FROM idx"
INDEX_FORWARD_FILL_SQL = f"WITH {PARSED_LINES}, {AXIS} SELECT code, trade_date, index_val, index_filled FROM filled"
PERFORMANCE_INDEX_SQL = f"WITH {PARSED_LINES}, {AXIS} SELECT code, sector, trade_date, index_val, index_filled FROM filled"

CURRENT_INDEX_SQL = f"""
WITH {PARSED_LINES}, {AXIS}
SELECT l.code, l.sector, f.index_val, l.rsi
FROM latest l LEFT JOIN filled f ON f.code IS NOT DISTINCT FROM l.code AND f.axis_pos = (SELECT max(axis_pos) FROM axis)
"""

OVERHEATED_TOP_K_SQL = f"""
WITH {PARSED_LINES}, {AXIS},
cands AS (
  SELECT l.code, l.sector, f.index_val, l.rsi
  FROM latest l LEFT JOIN filled f ON f.code IS NOT DISTINCT FROM l.code AND f.axis_pos = (SELECT max(axis_pos) FROM axis)
  WHERE l.rsi >= 70 OR l.pct_b > 1
)
SELECT CAST(rank AS BIGINT) AS rank, code, sector, index_val,
       CASE WHEN index_val IS NULL THEN NULL ELSE printf('%.1f', {_r('index_val', 1)}) END AS index_text, rsi
FROM (SELECT *, row_number() OVER (ORDER BY index_val DESC NULLS LAST, code) AS rank FROM cands) t
WHERE rank <= 3
"""

SIGNAL_HISTORY_SQL = f"""
WITH {PARSED_LINES}
SELECT code, trade_date, sector, {STATUS} AS status, {DIRECTION} AS direction FROM dedup
"""

STATUS_TRANSITIONS_SQL = f"""
WITH {PARSED_LINES},
h AS (SELECT code, trade_date, {STATUS} AS status FROM dedup),
p AS (SELECT *, lag(trade_date) OVER (PARTITION BY code ORDER BY trade_date) AS prev_date,
                lag(status) OVER (PARTITION BY code ORDER BY trade_date) AS prev_status FROM h)
SELECT code, trade_date, prev_date, prev_status, status FROM p
WHERE prev_date IS NOT NULL AND status IS DISTINCT FROM prev_status
"""

OVERHEATED_STREAKS_SQL = f"""
WITH {PARSED_LINES},
h AS (SELECT code, trade_date, {STATUS} = 'overheated' AS hot FROM dedup),
g AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY trade_date)
              - row_number() OVER (PARTITION BY code, hot ORDER BY trade_date) AS island FROM h)
SELECT code, min(trade_date) AS start_date, max(trade_date) AS end_date, CAST(count(*) AS BIGINT) AS n_days
FROM g WHERE hot GROUP BY code, island
"""

SECTOR_BREADTH_SQL = f"""
WITH {PARSED_LINES}, h AS (SELECT sector, trade_date, {STATUS} AS status FROM dedup)
SELECT sector, trade_date,
       CAST(count(*) FILTER (WHERE status = 'overheated') AS BIGINT) AS n_overheated,
       CAST(count(*) FILTER (WHERE status = 'undervalued') AS BIGINT) AS n_undervalued,
       CAST(count(*) FILTER (WHERE status = 'normal') AS BIGINT) AS n_normal,
       CAST(count(*) AS BIGINT) AS n_codes
FROM h GROUP BY sector, trade_date
"""

# ---------------------------------------------------------------- data quality and fetch log

BARS_QUALITY_REPORT_SQL = f"""
WITH {CURRENT_BARS},
raw AS (SELECT ticker, count(*) AS n_rows, count(DISTINCT trade_date) AS n_dates,
               count(DISTINCT (trade_date, fetched_at)) AS n_versions,
               min(trade_date) AS first_date, max(trade_date) AS last_date
        FROM daily_bars GROUP BY ticker),
d AS (SELECT ticker, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM daily_bars) t GROUP BY ticker),
c AS (SELECT b.ticker,
             count(*) FILTER (WHERE b.close IS NULL OR (CAST(b.close AS VARCHAR) ILIKE '%nan')) AS n_null_close,
             count(*) FILTER (WHERE b.volume = 0) AS n_zero_volume
      FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC) AS rn
            FROM daily_bars) b WHERE rn = 1 GROUP BY b.ticker)
SELECT raw.ticker, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_rows - n_distinct AS BIGINT) AS n_repeats,
       CAST(n_dates AS BIGINT) AS n_dates, CAST(n_versions AS BIGINT) AS n_versions,
       CAST(n_null_close AS BIGINT) AS n_null_close, CAST(n_zero_volume AS BIGINT) AS n_zero_volume,
       first_date, last_date
FROM raw JOIN d ON raw.ticker = d.ticker JOIN c ON raw.ticker = c.ticker
"""

CALENDAR = """cal AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS pos
                       FROM (SELECT DISTINCT trade_date FROM daily_bars) t)"""

BAR_GAPS_SQL = f"""
WITH {CALENDAR},
span AS (SELECT ticker, min(trade_date) AS lo, max(trade_date) AS hi FROM daily_bars GROUP BY ticker),
miss AS (
  SELECT s.ticker, c.trade_date AS missing_date, c.pos
  FROM span s JOIN cal c ON c.trade_date > s.lo AND c.trade_date < s.hi
  WHERE NOT EXISTS (SELECT 1 FROM daily_bars b WHERE b.ticker = s.ticker AND b.trade_date = c.trade_date)
),
runs AS (SELECT *, pos - row_number() OVER (PARTITION BY ticker ORDER BY pos) AS grp FROM miss)
SELECT ticker, missing_date, CAST(count(*) OVER (PARTITION BY ticker, grp) AS BIGINT) AS gap_len FROM runs
"""

LATE_BARS_SQL = """
SELECT ticker, trade_date, first_fetched, CAST(lag_days AS BIGINT) AS lag_days FROM (
  SELECT ticker, trade_date, min(fetched_at) AS first_fetched,
         date_diff('day', trade_date, CAST(timezone('UTC', min(fetched_at)) AS DATE)) AS lag_days
  FROM daily_bars GROUP BY ticker, trade_date) t
WHERE lag_days >= 1
"""

INVALID_BARS_SQL = """
SELECT DISTINCT ticker, trade_date, fetched_at,
       CASE WHEN close <= 0 AND NOT (CAST(close AS VARCHAR) ILIKE '%nan') THEN 'nonpositive_close'
            WHEN volume < 0 THEN 'negative_volume'
            WHEN high < low AND NOT (CAST(high AS VARCHAR) ILIKE '%nan') AND NOT (CAST(low AS VARCHAR) ILIKE '%nan') THEN 'high_below_low' END AS reason
FROM daily_bars
WHERE (close <= 0 AND NOT (CAST(close AS VARCHAR) ILIKE '%nan')) OR volume < 0 OR (high < low AND NOT (CAST(high AS VARCHAR) ILIKE '%nan') AND NOT (CAST(low AS VARCHAR) ILIKE '%nan'))
"""

BAR_REVISIONS_SQL = """
WITH v AS (SELECT ticker, trade_date, fetched_at, CASE WHEN (CAST(close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE close END AS close FROM daily_bars),
f AS (SELECT ticker, trade_date, arg_min(close, fetched_at) AS first_close, arg_max(close, fetched_at) AS current_close,
             count(DISTINCT fetched_at) AS n_versions,
             min(fetched_at) AS f0, max(fetched_at) AS f1 FROM v GROUP BY ticker, trade_date),
g AS (SELECT f.ticker, f.trade_date,
             (SELECT close FROM v WHERE v.ticker = f.ticker AND v.trade_date = f.trade_date AND v.fetched_at = f.f0 LIMIT 1) AS first_close,
             (SELECT close FROM v WHERE v.ticker = f.ticker AND v.trade_date = f.trade_date AND v.fetched_at = f.f1 LIMIT 1) AS current_close,
             n_versions FROM f)
SELECT ticker, trade_date, first_close, current_close, CAST(n_versions AS BIGINT) AS n_versions
FROM g WHERE first_close IS DISTINCT FROM current_close
"""

ORPHAN_BARS_SQL = """
SELECT ticker, CAST(count(*) AS BIGINT) AS n_rows, max(trade_date) AS last_date FROM daily_bars
WHERE ticker NOT IN (SELECT ticker FROM instruments WHERE ticker IS NOT NULL) GROUP BY ticker
"""

STALE_SERIES_SQL = f"""
WITH {CALENDAR},
last AS (SELECT i.code, max(b.trade_date) AS last_date FROM daily_bars b JOIN instruments i ON b.ticker = i.ticker GROUP BY i.code)
SELECT l.code, l.last_date,
       CAST((SELECT count(*) FROM cal WHERE trade_date > l.last_date AND trade_date <= {AS_OF}) AS BIGINT) AS days_behind,
       i.delisted_on
FROM last l JOIN instruments i ON l.code = i.code
WHERE l.last_date < {AS_OF}
"""

RESTATED_SERIES_SQL = f"""
SELECT b.ticker, i.code, CAST(count(DISTINCT b.trade_date) AS BIGINT) AS n_changed, min(b.trade_date) AS first_changed
FROM daily_bars b LEFT JOIN (SELECT ticker, min(code) AS code FROM instruments GROUP BY ticker) i ON b.ticker = i.ticker
WHERE b.fetched_at >= TIMESTAMPTZ '2026-12-23 00:00:00+00'
  AND b.trade_date > {AS_OF} - INTERVAL 24 MONTH AND b.trade_date <= {AS_OF}
GROUP BY b.ticker, i.code
"""

FINAL_ATTEMPTS = """
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_date, ticker ORDER BY attempt_no DESC, attempt_id DESC) AS rn,
                  count(*) OVER (PARTITION BY run_date, ticker) AS n,
                  max(started_at) OVER (PARTITION BY run_date, ticker) AS last_start
           FROM fetch_attempts),
fin AS (SELECT run_date, ticker, n AS attempts, status AS final_status, last_start AS last_started
        FROM ranked WHERE rn = 1)"""

FETCH_STATUS_SUMMARY_SQL = f"""
WITH {FINAL_ATTEMPTS}
SELECT run_date, CAST(count(*) AS BIGINT) AS n_tickers,
       CAST(count(*) FILTER (WHERE final_status = 'ok') AS BIGINT) AS n_ok,
       CAST(count(*) FILTER (WHERE final_status = 'empty') AS BIGINT) AS n_empty,
       CAST(count(*) FILTER (WHERE final_status = 'error') AS BIGINT) AS n_error,
       CAST(count(*) FILTER (WHERE final_status IS NULL) AS BIGINT) AS n_unfinished,
       CAST(count(*) FILTER (WHERE attempts > 1) AS BIGINT) AS n_retried
FROM fin GROUP BY run_date
"""

FETCH_STREAM_STATUS_SQL = f"""
WITH {FINAL_ATTEMPTS}
SELECT run_date, ticker, CAST(attempts AS BIGINT) AS attempts, final_status, last_started FROM fin
"""

FETCH_RESTART_PLAN_SQL = """
WITH d AS (SELECT max(run_date) AS run_date FROM fetch_attempts),
u AS (SELECT ticker, min(code) AS code FROM instruments, d
      WHERE listed_on <= d.run_date AND (delisted_on IS NULL OR delisted_on > d.run_date) GROUP BY ticker),
day AS (SELECT f.* FROM fetch_attempts f, d WHERE f.run_date = d.run_date),
a AS (SELECT ticker, count(*) AS attempts,
             max(CASE WHEN rn = 1 THEN status END) AS last_status,
             bool_or(status IN ('ok', 'empty')) AS done
      FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY attempt_no DESC, attempt_id DESC) AS rn FROM day) t
      GROUP BY ticker)
SELECT u.ticker, u.code, CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts, a.last_status
FROM u LEFT JOIN a ON u.ticker = a.ticker
WHERE NOT coalesce(a.done, false)
"""

LATEST_RAW = """
latest_raw AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC) AS rn FROM daily_bars) t
  WHERE rn = 1
)"""

BARS_LANDING_INGEST_SQL = f"""
WITH {LATEST_RAW},
n AS (SELECT ticker, trade_date, count(DISTINCT fetched_at) AS n_versions FROM daily_bars GROUP BY ticker, trade_date)
SELECT l.ticker, l.trade_date,
       CASE WHEN (CAST(open AS VARCHAR) ILIKE '%nan') THEN NULL ELSE open END AS open,
       CASE WHEN (CAST(high AS VARCHAR) ILIKE '%nan') THEN NULL ELSE high END AS high,
       CASE WHEN (CAST(low AS VARCHAR) ILIKE '%nan') THEN NULL ELSE low END AS low,
       CASE WHEN (CAST(close AS VARCHAR) ILIKE '%nan') OR close <= 0 THEN NULL ELSE close END AS close,
       CASE WHEN volume < 0 THEN NULL ELSE volume END AS volume,
       dividends, stock_splits, fetched_at, CAST(n.n_versions AS BIGINT) AS n_versions
FROM latest_raw l JOIN n ON l.ticker = n.ticker AND l.trade_date = n.trade_date
"""

BARS_HISTORY_UPSERT_SQL = f"""
WITH {LATEST_RAW}
SELECT ticker, trade_date,
       CASE WHEN (CAST(open AS VARCHAR) ILIKE '%nan') THEN NULL ELSE open END AS open,
       CASE WHEN (CAST(high AS VARCHAR) ILIKE '%nan') THEN NULL ELSE high END AS high,
       CASE WHEN (CAST(low AS VARCHAR) ILIKE '%nan') THEN NULL ELSE low END AS low,
       CASE WHEN (CAST(close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE close END AS close,
       volume,
       CASE WHEN (CAST(dividends AS VARCHAR) ILIKE '%nan') THEN NULL ELSE dividends END AS dividends,
       CASE WHEN (CAST(stock_splits AS VARCHAR) ILIKE '%nan') THEN NULL ELSE stock_splits END AS stock_splits,
       fetched_at
FROM latest_raw
"""

BARS_STREAM_LATEST_SQL = """
SELECT ticker, trade_date, CASE WHEN (CAST(close AS VARCHAR) ILIKE '%nan') THEN NULL ELSE close END AS close, volume, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC) AS rn FROM daily_bars) t
WHERE rn = 1
"""

MARKET_DAILY_TOTALS_STREAM_SQL = f"""
WITH latest AS ({BARS_STREAM_LATEST_SQL})
SELECT trade_date, CAST(count(*) AS BIGINT) AS n_tickers,
       CAST(count(*) FILTER (WHERE volume > 0) AS BIGINT) AS n_traded,
       CAST(coalesce(sum(volume) FILTER (WHERE volume >= 0), 0) AS BIGINT) AS total_volume
FROM latest GROUP BY trade_date
"""

APPROX_DISTINCT_TICKERS_BY_DATE_SQL = """
SELECT trade_date, CAST(count(DISTINCT ticker) AS BIGINT) AS n_tickers_est FROM daily_bars GROUP BY trade_date
"""

INCREMENTAL_INDICATORS_SQL = _indicator_projection(
    "ticker, trade_date, close, rsi, pct_b, dev_25, volume_ratio, change_pct"
)

SECTOR_CHANGE_CORRELATION_SQL = f"""
WITH {CURRENT_BARS},
rets AS (
  SELECT s.sector_code, c.trade_date,
         (c.close / lag(c.close) OVER (PARTITION BY c.ticker ORDER BY c.trade_date) - 1) * 100 AS change_pct
  FROM cur c
  JOIN (SELECT ticker, min(code) AS code, arg_min(sector_code, code) AS sector_code FROM instruments GROUP BY ticker) i
    ON c.ticker = i.ticker
  JOIN sectors s ON i.sector_code = s.sector_code
),
daily AS (SELECT sector_code, trade_date, avg(change_pct) AS ret FROM rets GROUP BY sector_code, trade_date
          HAVING avg(change_pct) IS NOT NULL),
pairs AS (
  SELECT a.sector_code AS sector_a, b.sector_code AS sector_b, a.ret AS x, b.ret AS y
  FROM daily a JOIN daily b ON a.trade_date = b.trade_date AND a.sector_code < b.sector_code
),
present AS (SELECT DISTINCT sector_code FROM daily)
SELECT p1.sector_code AS sector_a, p2.sector_code AS sector_b, CAST(coalesce(st.n, 0) AS BIGINT) AS n_days,
       CASE WHEN st.n >= 2 AND st.vx > 0 AND st.vy > 0 THEN st.r END AS corr
FROM present p1 JOIN present p2 ON p1.sector_code < p2.sector_code
LEFT JOIN (SELECT sector_a, sector_b, count(*) AS n, corr(x, y) AS r, var_samp(x) AS vx, var_samp(y) AS vy
           FROM pairs GROUP BY sector_a, sector_b) st
  ON st.sector_a = p1.sector_code AND st.sector_b = p2.sector_code
"""


def _bad_number(name: str) -> str:
    raw = _field(name)
    return f"({raw} IS NOT NULL AND TRY_CAST({raw} AS DOUBLE) IS NULL)"


SNAPSHOT_FIELD_VALIDATION_SQL = f"""
WITH {PARSED_LINES},
checked AS (
  SELECT p.line_id, p.run_id,
         CASE WHEN p.problem IS NOT NULL THEN p.problem
              WHEN (p.trade_date IS NULL)
                OR ({_field('updated_at')} IS NOT NULL AND p.updated_at IS NULL)
                OR {' OR '.join(_bad_number(n) for n in ('price', 'change_pct', 'dev_5', 'dev_25', 'dev_75', 'rsi', 'pct_b', 'volume_ratio'))}
              THEN 'bad_value' END AS reason
  FROM (SELECT p.*, l.j FROM parsed p JOIN lines l ON p.line_id = l.line_id) p
)
SELECT line_id, run_id, reason FROM checked WHERE reason IS NOT NULL
"""

SECTOR_SIGNAL_COUNTS_SQL = f"""
WITH sig AS ({TODAYS_SIGNALS_SQL})
SELECT i.sector_code, s.sector, s.report_date,
       CAST(count(*) FILTER (WHERE s.status = 'overheated') AS BIGINT) AS n_overheated,
       CAST(count(*) FILTER (WHERE s.status = 'undervalued') AS BIGINT) AS n_undervalued,
       CAST(count(*) FILTER (WHERE s.status = 'normal') AS BIGINT) AS n_normal,
       CAST(count(*) FILTER (WHERE s.trade_date = s.report_date) AS BIGINT) AS n_current
FROM sig s JOIN instruments i ON s.code = i.code
GROUP BY i.sector_code, s.sector, s.report_date
"""

SNAPSHOT_HISTORY_MERGE_SQL = f"""
WITH {PARSED_LINES}
SELECT code, sector, trade_date, price, change_pct, dev_5, dev_25, dev_75, rsi, pct_b, volume_ratio, updated_at,
       line_id, run_id
FROM dedup
"""

CHART_SERIES_SQL = f"""
WITH {PARSED_LINES}, {AXIS}
SELECT code, sector, list(strftime(trade_date, '%Y/%m/%d') ORDER BY trade_date) AS labels,
       list(index_filled ORDER BY trade_date) AS data
FROM filled GROUP BY code, sector
"""

SNAPSHOT_DIFF_SQL = f"""
WITH {PARSED_LINES},
latest_run AS (SELECT max(run_id) AS r FROM snapshot_lines),
old_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY code, trade_date
                                 ORDER BY updated_at IS NULL DESC, updated_at DESC, line_id DESC) AS rn
    FROM recs WHERE run_id < (SELECT r FROM latest_run)) t WHERE rn = 1
)
SELECT coalesce(n.code, o.code) AS code, coalesce(n.trade_date, o.trade_date) AS trade_date,
       CASE WHEN o.line_id IS NULL THEN 'added' WHEN n.line_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM dedup n FULL OUTER JOIN old_dedup o ON n.code IS NOT DISTINCT FROM o.code AND n.trade_date IS NOT DISTINCT FROM o.trade_date
WHERE o.line_id IS NULL OR n.line_id IS NULL
   OR n.price IS DISTINCT FROM o.price OR n.change_pct IS DISTINCT FROM o.change_pct
   OR n.dev_5 IS DISTINCT FROM o.dev_5 OR n.dev_25 IS DISTINCT FROM o.dev_25 OR n.dev_75 IS DISTINCT FROM o.dev_75
   OR n.rsi IS DISTINCT FROM o.rsi OR n.pct_b IS DISTINCT FROM o.pct_b OR n.volume_ratio IS DISTINCT FROM o.volume_ratio
"""

CHANGE_TEXT = """CASE WHEN change_pct IS NULL THEN NULL
            WHEN change_pct > 0 THEN '+' || CAST(change_pct AS VARCHAR)
            ELSE CAST(change_pct AS VARCHAR) END"""

CHANGE_DIRECTION_SQL = f"""
WITH {PARSED_LINES}
SELECT code, change_pct, {DIRECTION} AS direction, {CHANGE_TEXT} AS change_text FROM latest
"""

PANEL_DISPLAY_TEXT_SQL = f"""
WITH {PARSED_LINES}
SELECT code, {CHANGE_TEXT} AS change_text,
       CASE WHEN rsi IS NULL THEN NULL ELSE printf('%.1f', rsi) END AS rsi_text,
       CASE WHEN pct_b IS NULL THEN NULL ELSE printf('%.2f', pct_b) END AS pct_b_text,
       strftime((SELECT max(trade_date) FROM latest), '%Y-%m-%d') AS report_text
FROM latest
"""

TOP_K_HISTORY_SQL = f"""
WITH {PARSED_LINES},
dated AS (SELECT * FROM dedup WHERE trade_date IS NOT NULL),
days AS (SELECT trade_date AS d, row_number() OVER (ORDER BY trade_date) AS pos
         FROM (SELECT DISTINCT trade_date FROM dated) t),
bases AS (SELECT a.d, b.d AS base_d FROM days a JOIN days b ON b.pos = greatest(a.pos - 299, 1)),
grid AS (SELECT c.code, x.d FROM (SELECT DISTINCT code FROM dated) c CROSS JOIN days x),
lat AS (SELECT g.code, g.d, r.trade_date, r.price, r.rsi, r.pct_b
        FROM grid g ASOF JOIN dated r ON g.code = r.code AND g.d >= r.trade_date),
cands AS (
  SELECT l.d AS report_date, l.code, l.rsi,
         CASE WHEN l.trade_date = l.d AND bp.price IS NOT NULL AND bp.price <> 0
              THEN {_r('l.price / bp.price * 100', 2)} END AS index_val
  FROM lat l JOIN bases b ON b.d = l.d
  LEFT JOIN dated bp ON bp.code = l.code AND bp.trade_date = b.base_d
  WHERE l.rsi >= 70 OR l.pct_b > 1
)
SELECT report_date, CAST(rank AS BIGINT) AS rank, code, index_val, rsi FROM (
  SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY index_val DESC NULLS LAST, code) AS rank FROM cands) t
WHERE rank <= 3
"""

# Every as-of day reruns the snapshot over its own lookback: a brute-force restatement of the replay.
PANEL_REPLAY_SQL = f"""
WITH {CURRENT_BARS},
univ AS (
  SELECT c.*, i.code
  FROM cur c
  JOIN (SELECT ticker, min(code) AS code, arg_min(sector_code, code) AS sector_code FROM instruments GROUP BY ticker) i
    ON c.ticker = i.ticker
  JOIN sectors s ON i.sector_code = s.sector_code
),
days AS (SELECT DISTINCT trade_date AS as_of FROM cur),
per_day AS (
  SELECT d.as_of, u.* FROM days d
  JOIN univ u ON u.trade_date > d.as_of - INTERVAL 24 MONTH AND u.trade_date <= d.as_of
),
{_indicator_ctes('per_day', 'as_of, code')},
newest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY as_of, code ORDER BY trade_date DESC) AS rn
                 FROM i3 WHERE {COMPLETE}) t WHERE rn = 1
)
SELECT as_of, code, trade_date, {_r('change_pct', 2)} AS change_pct, {_r('rsi', 1)} AS rsi, {_r('pct_b', 2)} AS pct_b,
       CASE WHEN {_r('rsi', 1)} >= 70 OR {_r('pct_b', 2)} > 1 THEN 'overheated'
            WHEN {_r('rsi', 1)} <= 30 OR {_r('pct_b', 2)} < 0 THEN 'undervalued' ELSE 'normal' END AS status
FROM newest
"""

STATUS_PERSISTENCE_MODEL_SQL = f"""
WITH {PARSED_LINES},
h AS (SELECT code, sector, trade_date, {STATUS} AS status FROM dedup),
l AS (
  SELECT *,
         lead(status, 1) OVER w AS s1, lead(status, 2) OVER w AS s2, lead(status, 3) OVER w AS s3,
         lead(status, 4) OVER w AS s4, lead(status, 5) OVER w AS s5
  FROM h WINDOW w AS (PARTITION BY code ORDER BY trade_date)
),
ev AS (
  SELECT code, sector, status,
         CASE WHEN s1 = status AND s2 = status AND s3 = status AND s4 = status AND s5 = status THEN 1 ELSE 0 END AS kept
  FROM l WHERE status IN ('overheated', 'undervalued') AND s5 IS NOT NULL
),
by_code AS (SELECT code, sector, status, count(*) AS n, sum(kept) AS k FROM ev GROUP BY code, sector, status),
by_sector AS (SELECT sector, status, sum(kept) * 1.0 / count(*) AS p FROM ev GROUP BY sector, status)
SELECT c.code, c.sector, c.status, CAST(c.n AS BIGINT) AS n_events, CAST(c.k AS BIGINT) AS n_persisted,
       c.k * 1.0 / c.n AS p_code, s.p AS p_sector, (c.k + 10.0 * s.p) / (c.n + 10.0) AS p_persist
FROM by_code c LEFT JOIN by_sector s ON c.sector IS NOT DISTINCT FROM s.sector AND c.status = s.status
"""

PIVOT_PRICES_SQL = f"""
WITH {PARSED_LINES},
ax AS (SELECT DISTINCT trade_date FROM dedup WHERE trade_date IS NOT NULL ORDER BY trade_date DESC LIMIT 300),
src AS (SELECT d.trade_date, d.sector, d.price FROM dedup d JOIN ax ON d.trade_date = ax.trade_date
        WHERE d.sector IS NOT NULL)
SELECT * FROM (PIVOT src ON sector USING avg(price) GROUP BY trade_date) ORDER BY trade_date
"""

# ---------------------------------------------------------------- past signals under later data

CLEAN_VALUES = """
  CASE WHEN (CAST(open AS VARCHAR) ILIKE '%nan') THEN NULL ELSE open END AS open,
  CASE WHEN (CAST(high AS VARCHAR) ILIKE '%nan') THEN NULL ELSE high END AS high,
  CASE WHEN (CAST(low AS VARCHAR) ILIKE '%nan') THEN NULL ELSE low END AS low,
  CASE WHEN (CAST(close AS VARCHAR) ILIKE '%nan') OR close <= 0 THEN NULL ELSE close END AS close,
  CASE WHEN volume < 0 THEN NULL ELSE volume END AS volume,
  CASE WHEN (CAST(dividends AS VARCHAR) ILIKE '%nan') THEN NULL ELSE dividends END AS dividends,
  CASE WHEN (CAST(stock_splits AS VARCHAR) ILIKE '%nan') THEN NULL ELSE stock_splits END AS stock_splits"""

ROUNDED_STATUS = f"""CASE WHEN {_r('rsi', 1)} >= 70 OR {_r('pct_b', 2)} > 1 THEN 'overheated'
            WHEN {_r('rsi', 1)} <= 30 OR {_r('pct_b', 2)} < 0 THEN 'undervalued' ELSE 'normal' END"""

# For every day, the bars fetched until its end are picked anew and the panel is computed from them alone.
SIGNAL_REVISION_AUDIT_SQL = f"""
WITH days AS (SELECT DISTINCT trade_date AS as_of FROM daily_bars),
picked AS (
  SELECT d.as_of, b.*, row_number() OVER (PARTITION BY d.as_of, b.ticker, b.trade_date ORDER BY b.fetched_at DESC) AS version
  FROM days d JOIN daily_bars b ON b.trade_date > d.as_of - INTERVAL 24 MONTH AND b.trade_date <= d.as_of
   AND b.fetched_at < CAST(d.as_of + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
),
known AS (
  SELECT p.as_of, i.code, p.trade_date, {CLEAN_VALUES}
  FROM picked p JOIN instruments i ON p.ticker = i.ticker JOIN sectors s ON i.sector_code = s.sector_code
  WHERE p.version = 1
),
{_indicator_ctes('known', 'as_of, code')},
published AS (
  SELECT as_of, code, trade_date, {ROUNDED_STATUS} AS status
  FROM (SELECT *, row_number() OVER (PARTITION BY as_of, code ORDER BY trade_date DESC) AS rn FROM i3 WHERE {COMPLETE}) t
  WHERE rn = 1
),
replayed AS ({PANEL_REPLAY_SQL})
SELECT coalesce(p.as_of, r.as_of) AS as_of, coalesce(p.code, r.code) AS code, p.trade_date AS known_date,
       p.status AS known_status, r.trade_date AS current_date, r.status AS current_status
FROM published p FULL OUTER JOIN replayed r ON p.as_of = r.as_of AND p.code = r.code
WHERE p.status IS DISTINCT FROM r.status
"""

SIGNAL_BACKTEST_SQL = f"""
WITH {CURRENT_BARS}, {_indicator_ctes('cur', 'ticker')},
ahead AS (
  SELECT *, lead(close, 5) OVER w AS c5, lead(close, 25) OVER w AS c25, lead(close, 75) OVER w AS c75
  FROM i3 WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
signals AS (SELECT *, {ROUNDED_STATUS} AS status FROM ahead WHERE rsi IS NOT NULL AND pct_b IS NOT NULL),
forward AS (
  SELECT trade_date, status, 5 AS horizon, (c5 / close - 1) * 100 AS r FROM signals
  UNION ALL SELECT trade_date, status, 25, (c25 / close - 1) * 100 FROM signals
  UNION ALL SELECT trade_date, status, 75, (c75 / close - 1) * 100 FROM signals
),
compared AS (SELECT *, r - avg(r) OVER (PARTITION BY trade_date, horizon) AS excess FROM forward WHERE r IS NOT NULL)
SELECT status, horizon, count(*) AS n_signals, avg(r) AS mean_return, avg(excess) AS mean_excess,
       avg(CASE WHEN r > 0 THEN 1.0 ELSE 0.0 END) AS share_up
FROM compared GROUP BY status, horizon
"""

SECTOR_BASKET_SNAPSHOT_SQL = f"""
WITH {CURRENT_BARS},
moves AS (SELECT *, (close / lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) - 1) * 100 AS change FROM cur),
days AS (
  SELECT s.sector_code, s.sector_name, m.trade_date, avg(m.change) AS change, coalesce(sum(m.volume), 0) AS volume
  FROM moves m JOIN instruments i ON m.ticker = i.ticker JOIN sectors s ON i.sector_code = s.sector_code
  GROUP BY ALL HAVING avg(m.change) IS NOT NULL
),
priced AS (
  SELECT *, 100 * product(1 + change / 100) OVER (PARTITION BY sector_code ORDER BY trade_date) AS close FROM days
),
recent AS (SELECT sector_code AS code, sector_name AS sector, trade_date, close, volume FROM priced WHERE {LOOKBACK}),
{_indicator_ctes('recent', 'code')},
kept AS (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY trade_date DESC) AS rn FROM i3
  WHERE ma_75 IS NOT NULL AND rsi IS NOT NULL AND pct_b IS NOT NULL AND change_pct IS NOT NULL AND volume_ratio IS NOT NULL
)
SELECT code, sector, trade_date, close AS price, change_pct, dev_5, dev_25, dev_75, rsi, pct_b, volume_ratio,
       {ROUNDED_STATUS} AS status
FROM kept WHERE rn <= 250
"""

# Compares every two tickers day by day.
CO_MOVING_INSTRUMENTS_SQL = f"""
WITH r AS (SELECT ticker, trade_date, change_pct AS x FROM ({TECHNICAL_INDICATORS_SQL}) t WHERE change_pct IS NOT NULL),
pairs AS (
  SELECT a.ticker, b.ticker AS other_ticker, count(*) AS n_days,
         CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS corr
  FROM r a JOIN r b ON a.trade_date = b.trade_date AND a.ticker <> b.ticker
  GROUP BY a.ticker, b.ticker HAVING count(*) >= 250
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY round(corr, 9) DESC, other_ticker) AS rank
  FROM pairs WHERE corr IS NOT NULL
)
SELECT ticker, rank, other_ticker, corr, n_days FROM ranked WHERE rank <= 10
"""

FETCHED_NOT_LANDED_SQL = """
WITH ok AS (SELECT run_date, ticker, max(finished_at) AS fetched_at FROM fetch_attempts WHERE status = 'ok' GROUP BY ALL),
landed AS (SELECT trade_date, ticker, min(fetched_at) AS first_landed FROM daily_bars GROUP BY ALL)
SELECT o.run_date, o.ticker, o.fetched_at, l.first_landed, CASE WHEN l.first_landed IS NULL THEN 'missing' ELSE 'late' END AS state
FROM ok o LEFT JOIN landed l ON l.ticker = o.ticker AND l.trade_date = o.run_date
WHERE l.first_landed IS NULL OR l.first_landed >= CAST(o.run_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
"""

TOP_K_HISTORY_INDEX_TEXT_SQL = f"""
WITH ranking AS ({TOP_K_HISTORY_SQL}), {PARSED_LINES}
SELECT t.report_date, t.rank, t.code, arg_max(d.sector, d.trade_date) AS sector, t.index_val,
       printf('%.1f', {_r('t.index_val', 1)}) AS index_text, t.rsi
FROM ranking t JOIN dedup d ON d.code = t.code AND d.trade_date <= t.report_date
GROUP BY ALL
"""

# The state of each run, and the winner of each key after every run: a run's changes are the keys that it wins anew.
COMPLETE_RUNS_MERGE_SQL = f"""
WITH {PARSED_LINES},
arrived AS (SELECT run_id, count(*) AS n_lines FROM snapshot_lines GROUP BY run_id),
logged AS (
  SELECT run_id, CAST(sum(lines_written) AS BIGINT) AS n_logged, bool_or(finished_at IS NULL OR lines_written IS NULL) AS stopped
  FROM snapshot_runs GROUP BY run_id
),
states AS (
  SELECT coalesce(a.run_id, l.run_id) AS run_id, coalesce(a.n_lines, 0) AS n_lines, l.n_logged,
         CASE WHEN l.run_id IS NULL THEN 'unlogged' WHEN l.stopped THEN 'stopped'
              WHEN l.n_logged <> coalesce(a.n_lines, 0) THEN 'mismatch' ELSE 'complete' END AS state
  FROM arrived a FULL OUTER JOIN logged l ON a.run_id = l.run_id
),
merged AS (SELECT r.* FROM recs r JOIN states s ON r.run_id = s.run_id AND s.state = 'complete'),
wins AS (
  SELECT m.run_id, NOT EXISTS (
           SELECT 1 FROM merged o WHERE o.code IS NOT DISTINCT FROM m.code AND o.trade_date IS NOT DISTINCT FROM m.trade_date AND o.run_id < m.run_id
         ) AS is_new
  FROM merged m WHERE NOT EXISTS (
    SELECT 1 FROM merged o WHERE o.code IS NOT DISTINCT FROM m.code AND o.trade_date IS NOT DISTINCT FROM m.trade_date AND o.run_id <= m.run_id
      AND (o.updated_at IS NULL, coalesce(o.updated_at, TIMESTAMP '1970-01-01'), o.line_id)
        > (m.updated_at IS NULL, coalesce(m.updated_at, TIMESTAMP '1970-01-01'), m.line_id)
  )
)
SELECT s.run_id, s.state, s.n_lines, s.n_logged, count(*) FILTER (WHERE w.is_new) AS n_inserted,
       count(*) FILTER (WHERE NOT w.is_new) AS n_replaced
FROM states s LEFT JOIN wins w ON s.run_id = w.run_id GROUP BY ALL
"""

# A trade follows from the one before it, step by step.
SIGNAL_TRADES_SQL = f"""
WITH RECURSIVE {CURRENT_BARS}, {_indicator_ctes('cur', 'ticker')},
signals AS (SELECT ticker, trade_date, {ROUNDED_STATUS} AS status FROM i3 WHERE rsi IS NOT NULL AND pct_b IS NOT NULL),
fills AS (
  SELECT s.ticker, s.trade_date, s.status, min(c.trade_date) AS day FROM signals s
  JOIN cur c ON c.ticker = s.ticker AND c.trade_date > s.trade_date AND c.open > 0
  WHERE s.status <> 'normal' GROUP BY ALL
),
steps AS (
  SELECT ticker, 1 AS n, min(day) AS day FROM fills WHERE status = 'undervalued' GROUP BY ticker
  UNION ALL
  SELECT s.ticker, s.n + 1, (SELECT min(f.day) FROM fills f WHERE f.ticker = s.ticker AND f.trade_date >= s.day
                             AND f.status = CASE WHEN s.n % 2 = 1 THEN 'overheated' ELSE 'undervalued' END)
  FROM steps s WHERE s.day IS NOT NULL
),
done AS (SELECT s.ticker, s.n, s.day, c.open AS price FROM steps s JOIN cur c ON c.ticker = s.ticker AND c.trade_date = s.day)
SELECT a.ticker, a.day AS entry_date, a.price AS entry_price, b.day AS exit_date, b.price AS exit_price,
       (b.price / a.price - 1) * 100 AS return_pct
FROM done a LEFT JOIN done b ON b.ticker = a.ticker AND b.n = a.n + 1 WHERE a.n % 2 = 1
"""

INSTRUMENT_FACTSHEET_SQL = f"""
WITH {CURRENT_BARS},
period AS (SELECT min(trade_date) AS first_day FROM (SELECT DISTINCT trade_date FROM daily_bars ORDER BY trade_date DESC LIMIT 300) t),
own AS (SELECT ticker, trade_date, close, coalesce(dividends, 0) AS dividends FROM cur, period WHERE trade_date >= first_day),
prices AS (
  SELECT *, lag(close) OVER w AS before, lag(trade_date) OVER w AS last_day, max(close) OVER w AS top
  FROM own WHERE close IS NOT NULL WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
),
moves AS (
  SELECT p.*, (close / top - 1) * 100 AS fall,
         (close + (SELECT sum(o.dividends) FROM own o WHERE o.ticker = p.ticker AND o.trade_date > p.last_day AND o.trade_date <= p.trade_date)) / before AS growth
  FROM prices p
)
SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date,
       arg_max(close, trade_date) / arg_min(close, trade_date) * 100 AS price_index,
       100 * coalesce(product(growth), 1) AS total_index, stddev_samp((close / before - 1) * 100) AS volatility,
       min(fall) AS max_drawdown, first(trade_date ORDER BY fall, trade_date) AS trough_date
FROM moves GROUP BY ticker
"""

FULL_DAILY_RUN_SQL = f"""
WITH panel AS ({TODAYS_SIGNALS_SQL}), {CURRENT_BARS},
days AS (SELECT DISTINCT trade_date FROM daily_bars ORDER BY trade_date DESC LIMIT 300),
prices AS (SELECT i.code, c.trade_date, {_r('c.close', 1)} AS price FROM cur c JOIN instruments i ON c.ticker = i.ticker),
priced AS (
  SELECT p.*, CASE WHEN b.price > 0 THEN {_r('n.price / b.price * 100', 2)} END AS index_val
  FROM panel p
  LEFT JOIN prices b ON b.code = p.code AND b.trade_date = (SELECT min(trade_date) FROM days)
  LEFT JOIN prices n ON n.code = p.code AND n.trade_date = (SELECT max(trade_date) FROM days)
),
top AS (SELECT code, row_number() OVER (ORDER BY index_val DESC NULLS LAST, code) AS rank FROM priced WHERE status = 'overheated')
SELECT p.code, p.sector, p.trade_date, p.report_date, p.change_pct, p.direction, p.rsi, p.pct_b, p.status, p.index_val, t.rank
FROM priced p LEFT JOIN top t ON t.code = p.code AND t.rank <= 3
"""
