-- Events kept by ingestion, once per record id: both ends named by a table or a path, a set event time
-- and an event date equal to the UTC date of the event time.
SELECT DISTINCT * FROM table_lineage
WHERE event_time IS NOT NULL
  AND (source_table_name IS NOT NULL OR source_path IS NOT NULL)
  AND (target_table_name IS NOT NULL OR target_path IS NOT NULL)
  AND event_date = CAST(timezone('UTC', event_time) AS DATE)
