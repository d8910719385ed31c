-- Per name, bar_ticks rows after the 30th in (tick, bar_id) order; every row counts.
SELECT bar_id, name, tick, close FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY name ORDER BY tick, bar_id) AS rn FROM bar_ticks
) WHERE rn > 30
