-- Per source row: whether a copy kept the identifier, lost its leading zeros, changed it or is missing.
WITH j AS (
    SELECT r.row_key, r.cpf AS source_cpf, c.cpf AS copy_cpf
    FROM identifier_rows r LEFT JOIN identifier_copies c ON c.row_key = r.row_key AND c.cpf IS NOT NULL
), g AS (
    SELECT row_key, source_cpf, count(copy_cpf) AS copies,
           bool_or(CAST(copy_cpf AS VARCHAR) = source_cpf) AS intact,
           min(copy_cpf) FILTER (WHERE starts_with(source_cpf, '0')
                                 AND CAST(copy_cpf AS VARCHAR) = regexp_replace(source_cpf, '^0+', '')) AS zeros,
           min(copy_cpf) AS least
    FROM j GROUP BY row_key, source_cpf
)
SELECT row_key, source_cpf,
       CASE WHEN copies = 0 THEN NULL WHEN intact THEN least WHEN zeros IS NOT NULL THEN zeros ELSE least END AS copy_cpf,
       CASE WHEN copies = 0 THEN 'missing' WHEN intact THEN 'intact'
            WHEN zeros IS NOT NULL THEN 'zeros_lost' ELSE 'changed' END AS status
FROM g
