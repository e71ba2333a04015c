-- Per catalog and schema, the five tables with the most rows that are not documented.
WITH health AS (@documentation_health@),
per_table AS (
    SELECT table_catalog, table_schema, table_name,
           count(*) FILTER (WHERE documentation_status <> 'documented') AS gaps,
           count(*) AS columns
    FROM health GROUP BY table_catalog, table_schema, table_name
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_catalog, table_schema
        ORDER BY gaps DESC, lower(concat_ws('.', table_catalog, table_schema, table_name)), table_name) AS rank
    FROM per_table WHERE gaps > 0
)
SELECT table_catalog, table_schema, table_name, gaps, columns, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 5
