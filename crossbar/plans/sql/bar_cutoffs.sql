-- Each daily_ohlc bar's time and that time minus exactly 21 days.
SELECT row_id, make_timestamp(date * 1000000) AS ts, make_timestamp((date - 21 * 86400) * 1000000) AS cutoff FROM daily_ohlc
