-- daily_ohlc rows with the rank of their batch among the distinct batches, from 0.
SELECT row_id, name, date, open, high, low, close, volume, batch,
  CAST(DENSE_RANK() OVER (ORDER BY batch) - 1 AS BIGINT) AS trigger_no
FROM daily_ohlc
