-- Each bar of bar_ticks valid for one tick.
SELECT bar_id, name, close, tick AS valid_from, tick + 1 AS valid_to FROM bar_ticks
