-- Per owner of a live holder: holder keys, classes, undocumented holders and export-named holders.
WITH d AS (@pii_estate_discovery@),
h AS (SELECT DISTINCT table_key, pii_class FROM d),
frags AS (SELECT DISTINCT lower(term) AS term FROM policy_terms WHERE rule_kind = 'export_fragment'),
ex AS (SELECT DISTINCT h.table_key FROM h JOIN frags f ON contains(h.table_key, f.term)),
owners AS (SELECT DISTINCT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key, table_owner
           FROM catalog_tables),
doc AS (SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key,
               bool_or(comment IS NOT NULL) AS documented FROM catalog_tables GROUP BY 1)
SELECT o.table_owner, count(DISTINCT h.table_key) AS holder_tables, count(DISTINCT h.pii_class) AS classes,
       count(DISTINCT CASE WHEN NOT doc.documented THEN h.table_key END) AS undocumented,
       count(DISTINCT CASE WHEN h.table_key IN (SELECT table_key FROM ex) THEN h.table_key END) AS exported
FROM owners o JOIN h ON h.table_key = o.table_key JOIN doc ON doc.table_key = h.table_key
GROUP BY o.table_owner
