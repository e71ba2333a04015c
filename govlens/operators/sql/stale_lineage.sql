-- Edges whose consumer is absent from the catalog, with distinct events and last sighting.
WITH ev AS (@lineage_events@), lt AS (@live_table_types@)
SELECT source_key, consumer_key, min(consumer_table) AS consumer_table, count(DISTINCT record_id) AS events,
       max(event_time) AS last_seen
FROM ev WHERE consumer_key NOT IN (SELECT table_key FROM lt)
GROUP BY source_key, consumer_key
