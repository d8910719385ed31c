-- daily_ohlc in bar-file field order.
SELECT date, open, high, low, close, volume, name FROM daily_ohlc
