-- Catalogs to scan: lower-cased first name part of the targets, with target counts and whether known.
WITH t AS (SELECT DISTINCT target_table FROM audit_targets),
g AS (SELECT lower(split_part(target_table, '.', 1)) AS catalog, count(*) AS targets FROM t GROUP BY 1)
SELECT catalog, targets, catalog IN (SELECT DISTINCT lower(table_catalog) FROM catalog_tables) AS is_known FROM g
