-- History keys a landed batch replaces, with row counts on both sides (DuckDB).
WITH b AS (
    SELECT 'escolas' AS tabela, TRY_CAST(nullif(trim(nu_ano_censo), '') AS INT) AS y,
           TRY_CAST(nullif(trim(co_entidade), '') AS BIGINT) AS k FROM escola_lote
    UNION ALL
    SELECT 'turmas', TRY_CAST(nullif(trim(nu_ano_censo), '') AS INT), TRY_CAST(nullif(trim(co_entidade), '') AS BIGINT)
    FROM turma_lote
    UNION ALL
    SELECT 'matriculas', TRY_CAST(nullif(trim(nu_ano_censo), '') AS INT), TRY_CAST(nullif(trim(co_entidade), '') AS BIGINT)
    FROM matricula_lote
), h AS (
    SELECT 'escolas' AS tabela, nu_ano_censo AS y, co_entidade AS k FROM escola_hist
    UNION ALL SELECT 'turmas', nu_ano_censo, co_entidade FROM turma_hist
    UNION ALL SELECT 'matriculas', nu_ano_censo, co_entidade FROM matricula_hist
), bn AS (SELECT tabela, y, k, count(*) AS n FROM b WHERE y IS NOT NULL AND k IS NOT NULL GROUP BY ALL),
   hn AS (SELECT tabela, y, k, count(*) AS n FROM h WHERE y IS NOT NULL AND k IS NOT NULL GROUP BY ALL)
SELECT hn.tabela, hn.y AS nu_ano_censo, hn.k AS co_entidade,
       CAST(hn.n AS BIGINT) AS linhas_removidas, CAST(bn.n AS BIGINT) AS linhas_novas
FROM hn JOIN bn ON hn.tabela = bn.tabela AND hn.y = bn.y AND hn.k = bn.k
