-- Per catalog and schema as spelled: table keys, holders of any personal-data class, undocumented holders, classes.
WITH d AS (@pii_estate_discovery@),
h AS (SELECT DISTINCT table_key, pii_class FROM d),
keys AS (SELECT DISTINCT table_catalog, table_schema,
                lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key FROM catalog_tables),
doc AS (SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key,
               bool_or(comment IS NOT NULL) AS documented FROM catalog_tables GROUP BY 1)
SELECT k.table_catalog, k.table_schema, count(DISTINCT k.table_key) AS tables,
       count(DISTINCT h.table_key) AS holders,
       count(DISTINCT CASE WHEN h.table_key IS NOT NULL AND NOT doc.documented THEN k.table_key END) AS undocumented_holders,
       count(DISTINCT h.pii_class) AS classes
FROM keys k LEFT JOIN h ON h.table_key = k.table_key JOIN doc ON doc.table_key = k.table_key
GROUP BY k.table_catalog, k.table_schema
