-- Table keys present in only one of the two metadata inputs, with the least spelling and column count.
WITH t AS (
    SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key,
           min((table_catalog, table_schema, table_name)) AS n
    FROM catalog_tables GROUP BY 1
), c AS (
    SELECT lower(concat_ws('.', table_catalog, table_schema, table_name)) AS table_key,
           min((table_catalog, table_schema, table_name)) AS n, count(DISTINCT column_name) AS cols
    FROM catalog_columns GROUP BY 1
), j AS (
    SELECT coalesce(t.table_key, c.table_key) AS table_key, t.n AS tn, c.n AS cn, c.cols
    FROM t FULL JOIN c ON t.table_key = c.table_key
    WHERE (t.table_key IS NULL) <> (c.table_key IS NULL)
)
SELECT table_key,
       CASE WHEN cn IS NULL THEN 'table_without_columns' ELSE 'columns_without_table' END AS kind,
       coalesce(tn, cn)[1] AS table_catalog, coalesce(tn, cn)[2] AS table_schema, coalesce(tn, cn)[3] AS table_name,
       CAST(coalesce(cols, 0) AS BIGINT) AS columns
FROM j
