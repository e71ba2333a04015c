-- One alert per event moving data from an identifier-holding table to a file path or an export-named table.
WITH sp AS (@source_pii_profile@),
frags AS (SELECT DISTINCT lower(term) AS term FROM policy_terms WHERE rule_kind = 'export_fragment'),
ev AS (
    SELECT DISTINCT record_id,
           lower(concat_ws('.', source_table_catalog, source_table_schema, source_table_name)) AS source_key,
           lower(concat_ws('.', target_table_catalog, target_table_schema, target_table_name)) AS target_key,
           target_path, target_table_name, event_time
    FROM table_lineage WHERE source_table_name IS NOT NULL
), h AS (SELECT * FROM ev WHERE source_key IN (SELECT table_key FROM sp))
SELECT record_id, source_key, target_path AS target, 'path' AS kind, event_time FROM h WHERE target_path IS NOT NULL
UNION ALL
SELECT record_id, source_key, target_key, 'export_table', event_time FROM h
WHERE target_path IS NULL AND target_table_name IS NOT NULL
  AND EXISTS (SELECT 1 FROM frags WHERE contains(h.target_key, frags.term))
