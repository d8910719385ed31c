-- Per daily_ohlc bar: close strictly above open, NULL if either is NULL, false on NaN.
SELECT row_id, name,
  CASE WHEN close IS NULL OR open IS NULL THEN NULL WHEN isnan(close) OR isnan(open) THEN false ELSE close > open END AS buy
FROM daily_ohlc
