-- The persisted edge table after every batch is merged: equal to the edges of the whole log at once.
WITH ev AS (@lineage_events@)
SELECT source_key, consumer_key, min(consumer_table) AS consumer_table, count(DISTINCT record_id) AS events,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM ev GROUP BY source_key, consumer_key
