-- Quality metrics of the three history tables (DuckDB), to check the Spark job.
SELECT 'escolas' AS tabela, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(CASE WHEN co_entidade IS NULL THEN 1 END) AS BIGINT) AS null_co_entidade,
       CAST(count(CASE WHEN nu_ano_censo < 2020 OR nu_ano_censo > 2030 THEN 1 END) AS BIGINT) AS invalid_ano
FROM escola_hist
UNION ALL
SELECT 'turmas', CAST(count(*) AS BIGINT), CAST(count(CASE WHEN co_entidade IS NULL THEN 1 END) AS BIGINT),
       CAST(count(CASE WHEN nu_ano_censo < 2020 OR nu_ano_censo > 2030 THEN 1 END) AS BIGINT)
FROM turma_hist
UNION ALL
SELECT 'matriculas', CAST(count(*) AS BIGINT), CAST(count(CASE WHEN co_entidade IS NULL THEN 1 END) AS BIGINT),
       CAST(count(CASE WHEN nu_ano_censo < 2020 OR nu_ano_censo > 2030 THEN 1 END) AS BIGINT)
FROM matricula_hist
