-- Silver totals split by what becomes of their rows in the wide table (DuckDB).
WITH e AS (SELECT nu_ano_censo AS y, co_entidade AS k, max(CASE WHEN tp_situacao_funcionamento = 1 THEN 1 ELSE 0 END) AS active
           FROM escola_hist GROUP BY ALL),
     f AS (SELECT 'turmas' AS tabela, nu_ano_censo AS y, co_entidade AS k, coalesce(qt_tur_bas, 0) AS n FROM turma_hist
           UNION ALL SELECT 'matriculas', nu_ano_censo, co_entidade, coalesce(qt_mat_bas, 0) FROM matricula_hist)
SELECT tabela, f.y AS nu_ano_censo, CAST(sum(n) AS BIGINT) AS total_silver,
       CAST(coalesce(sum(n) FILTER (active IS NULL), 0) AS BIGINT) AS sem_escola,
       CAST(coalesce(sum(n) FILTER (active = 0), 0) AS BIGINT) AS inativas,
       CAST(coalesce(sum(n) FILTER (active = 1), 0) AS BIGINT) AS contadas
FROM f LEFT JOIN e ON e.y = f.y AND e.k = f.k GROUP BY ALL
