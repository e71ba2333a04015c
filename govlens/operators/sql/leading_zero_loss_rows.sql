-- Source rows whose copied identifier is not intact, with both values.
WITH v AS (@leading_zero_verdicts@)
SELECT row_key, source_cpf, copy_cpf, status FROM v WHERE status <> 'intact'
