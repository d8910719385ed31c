-- daily_ohlc bars strictly after 2025-07-01 00:00:00 UTC.
SELECT row_id, name, date, open, high, low, close, volume, batch FROM daily_ohlc WHERE date > 1751328000
