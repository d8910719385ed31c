-- Each bar of bar_ticks valid for 50 ticks from its tick.
SELECT bar_id, tick AS valid_from, tick + 50 AS valid_to FROM bar_ticks
