-- Classes and pupils by teaching stage, per year and state (DuckDB).
WITH s AS (SELECT DISTINCT nu_ano_censo AS y, sg_uf, co_entidade AS k FROM escola_hist WHERE tp_situacao_funcionamento = 1),
     stages AS (SELECT unnest(['inf', 'fund', 'med', 'prof', 'eja']) AS etapa),
     t AS (UNPIVOT (SELECT nu_ano_censo AS y, co_entidade AS k, qt_tur_inf AS inf, qt_tur_fund AS fund, qt_tur_med AS med,
                           qt_tur_prof AS prof, qt_tur_eja AS eja FROM turma_hist)
           ON inf, fund, med, prof, eja INTO NAME etapa VALUE n),
     m AS (UNPIVOT (SELECT nu_ano_censo AS y, co_entidade AS k, qt_mat_inf AS inf, qt_mat_fund AS fund, qt_mat_med AS med,
                           qt_mat_prof AS prof, qt_mat_eja AS eja FROM matricula_hist)
           ON inf, fund, med, prof, eja INTO NAME etapa VALUE n),
     ts AS (SELECT s.y, sg_uf, etapa, sum(n) AS n FROM s JOIN t USING (y, k) GROUP BY ALL),
     ms AS (SELECT s.y, sg_uf, etapa, sum(n) AS n, count(DISTINCT k) FILTER (n > 0) AS escolas FROM s JOIN m USING (y, k) GROUP BY ALL)
SELECT g.y AS nu_ano_censo, g.sg_uf, g.etapa, coalesce(ms.escolas, 0) AS escolas,
       CAST(ts.n AS BIGINT) AS total_turmas, CAST(ms.n AS BIGINT) AS total_matriculas
FROM (SELECT DISTINCT y, sg_uf, etapa FROM s, stages) g
LEFT JOIN ts ON ts.y = g.y AND ts.etapa = g.etapa AND ts.sg_uf IS NOT DISTINCT FROM g.sg_uf
LEFT JOIN ms ON ms.y = g.y AND ms.etapa = g.etapa AND ms.sg_uf IS NOT DISTINCT FROM g.sg_uf
