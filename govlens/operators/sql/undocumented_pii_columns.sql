-- Health rows of columns named by a column-name term of any class whose column comment is null.
WITH health AS (@documentation_health@),
terms AS (SELECT DISTINCT lower(term) AS term, pii_class FROM policy_terms
          WHERE rule_kind = 'column_name' AND pii_class IS NOT NULL)
SELECT h.table_catalog, h.table_schema, h.table_name, h.column_name, h.data_type, t.pii_class, h.documentation_status
FROM health h JOIN terms t ON lower(h.column_name) = t.term
WHERE h.documentation_status IN ('critical', 'column_pending')
