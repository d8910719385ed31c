-- Each daily_ohlc bar's epoch-second date as a timestamp.
SELECT row_id, make_timestamp(date * 1000000) AS ts FROM daily_ohlc
