-- Per identifier-holding source key and target path: distinct events, writers and last sighting.
WITH sp AS (@source_pii_profile@),
ev AS (
    SELECT lower(concat_ws('.', source_table_catalog, source_table_schema, source_table_name)) AS source_key, *
    FROM table_lineage WHERE source_table_name IS NOT NULL AND target_path IS NOT NULL
)
SELECT source_key, target_path, count(DISTINCT record_id) AS events, count(DISTINCT created_by) AS writers,
       max(event_time) AS last_seen
FROM ev WHERE source_key IN (SELECT table_key FROM sp)
GROUP BY source_key, target_path
