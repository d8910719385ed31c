-- bar_ticks unchanged.
SELECT bar_id, name, tick, open, high, low, close, volume, batch FROM bar_ticks
