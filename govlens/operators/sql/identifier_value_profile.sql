-- Rows and leading-zero rows per format class of the stored identifier text; all six classes present.
WITH r AS (
    SELECT cpf, regexp_replace(cpf, '^\s+|\s+$', '', 'g') AS t FROM identifier_rows
), c AS (
    SELECT *, regexp_full_match(t, '[0-9]{11}') OR regexp_full_match(t, '[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}') AS shape,
           replace(replace(t, '.', ''), '-', '') AS bare
    FROM r
), k AS (
    SELECT t, CASE WHEN cpf IS NULL THEN 'null'
                WHEN shape AND replace(bare, left(bare, 1), '') = '' THEN 'all_same'
                WHEN regexp_full_match(cpf, '[0-9]{11}') THEN 'digits'
                WHEN regexp_full_match(cpf, '[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}') THEN 'formatted'
                WHEN shape THEN 'padded' ELSE 'other' END AS format
    FROM c
), labels(format) AS (VALUES ('null'), ('all_same'), ('digits'), ('formatted'), ('padded'), ('other'))
SELECT l.format, count(k.format) AS rows,
       count(k.format) FILTER (WHERE k.format NOT IN ('null', 'other') AND left(k.t, 1) = '0') AS leading_zero
FROM labels l LEFT JOIN k USING (format) GROUP BY l.format
