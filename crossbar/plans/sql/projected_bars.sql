-- bar_ticks keeping date (the tick), close and name.
SELECT bar_id, tick AS date, close, name FROM bar_ticks
