-- Per name, bar_ticks rows not preceded in delivery by a later-ticked bar of that name.
SELECT bar_id, name, tick, batch FROM bar_ticks b
WHERE NOT EXISTS (
  SELECT 1 FROM bar_ticks e WHERE e.name IS NOT DISTINCT FROM b.name AND e.batch < b.batch AND e.tick > b.tick
)
