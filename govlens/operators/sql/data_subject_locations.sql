-- Where each person's identifier lies: rows of the source and every consumer table, whatever the format.
WITH held AS (
    SELECT regexp_replace(cpf, '[^0-9]', '', 'g') AS digits, 1 AS n, NULL AS consumer FROM identifier_rows
    UNION ALL
    SELECT regexp_replace(cpf, '[^0-9]', '', 'g'), 0, lower(consumer_table) FROM identifier_deliveries
)
SELECT lpad(digits, 11, '0') AS identifier, sum(n)::BIGINT AS source_rows,
       coalesce(list_sort(list(DISTINCT consumer) FILTER (WHERE consumer IS NOT NULL)), []) AS consumer_tables
FROM held
WHERE length(digits) BETWEEN 1 AND 11 AND digits != repeat('0', length(digits))
GROUP BY 1
