-- Rows and distinct keys per copy issue; all five issues present.
WITH issues AS (
    SELECT 'missing_copy' AS issue, row_key, 1 AS w FROM identifier_rows
    WHERE row_key NOT IN (SELECT row_key FROM identifier_copies)
    UNION ALL
    SELECT 'unknown_key', row_key, 1 FROM identifier_copies WHERE row_key NOT IN (SELECT row_key FROM identifier_rows)
    UNION ALL
    SELECT 'repeated_key', row_key, 1 FROM identifier_copies
    WHERE row_key IN (SELECT row_key FROM identifier_copies GROUP BY row_key HAVING count(*) > 1)
    UNION ALL
    SELECT 'exact_repeat', row_key, count(*) - 1 FROM identifier_copies
    GROUP BY row_key, cpf, copied_at HAVING count(*) > 1
    UNION ALL
    SELECT 'null_value', row_key, 1 FROM identifier_copies WHERE cpf IS NULL
), labels(issue) AS (VALUES ('missing_copy'), ('unknown_key'), ('repeated_key'), ('exact_repeat'), ('null_value'))
SELECT l.issue, CAST(coalesce(sum(i.w), 0) AS BIGINT) AS rows, count(DISTINCT i.row_key) AS keys
FROM labels l LEFT JOIN issues i USING (issue) GROUP BY l.issue
