-- Lineage events with a table at both ends, keyed by the lower-cased qualified names of the ends.
SELECT lower(concat_ws('.', source_table_catalog, source_table_schema, source_table_name)) AS source_key,
           lower(concat_ws('.', target_table_catalog, target_table_schema, target_table_name)) AS consumer_key,
           concat_ws('.', target_table_catalog, target_table_schema, target_table_name) AS consumer_table,
           record_id, event_time
    FROM table_lineage WHERE source_table_name IS NOT NULL AND target_table_name IS NOT NULL
