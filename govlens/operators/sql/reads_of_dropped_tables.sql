-- Per dropped source key and reading entity: distinct events, readers and last sighting.
WITH lt AS (@live_table_types@),
ev AS (
    SELECT lower(concat_ws('.', source_table_catalog, source_table_schema, source_table_name)) AS source_key, *
    FROM table_lineage WHERE source_table_name IS NOT NULL
)
SELECT source_key, entity_type, entity_id, count(DISTINCT record_id) AS events,
       count(DISTINCT created_by) AS readers, max(event_time) AS last_seen
FROM ev WHERE source_key NOT IN (SELECT table_key FROM lt)
GROUP BY source_key, entity_type, entity_id
