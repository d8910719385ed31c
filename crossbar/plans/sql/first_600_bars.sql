-- The first 600 daily_ohlc bars by (date, row_id).
SELECT row_id, name, date, open, high, low, close, volume, batch FROM daily_ohlc ORDER BY date, row_id LIMIT 600
