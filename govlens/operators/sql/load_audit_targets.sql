-- Every target row positioned and keyed, with repeat, shape and existence flags.
WITH firsts AS (SELECT target_table, min(target_order) AS first_order FROM audit_targets GROUP BY target_table),
keys AS (SELECT DISTINCT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS k FROM catalog_tables)
SELECT a.target_table, a.target_order, lower(a.target_table) AS target_key, f.first_order,
       a.target_order > f.first_order AS is_repeat,
       CAST(len(string_split(a.target_table, '.')) AS INTEGER) AS name_parts,
       a.target_table <> trim(a.target_table) AS has_outer_space,
       lower(a.target_table) IN (SELECT k FROM keys) AS is_known
FROM audit_targets a JOIN firsts f USING (target_table)
