-- Schools that stayed, opened and stopped since the year before, per state (DuckDB).
WITH a AS (SELECT DISTINCT nu_ano_censo AS y, co_entidade AS k FROM escola_hist WHERE tp_situacao_funcionamento = 1),
     years AS (SELECT DISTINCT nu_ano_censo AS y FROM escola_hist),
     later AS (SELECT y FROM years WHERE y - 1 IN (SELECT y FROM years)),
     c AS (SELECT coalesce(n.y, b.y + 1) AS y, coalesce(n.k, b.k) AS k, n.k IS NOT NULL AS now, b.k IS NOT NULL AS before
           FROM a n FULL JOIN a b ON n.y = b.y + 1 AND n.k = b.k)
SELECT y AS nu_ano_censo, CAST(left(CAST(k AS VARCHAR), 2) AS INT) AS co_uf,
       count(*) FILTER (now AND before) AS mantidas, count(*) FILTER (NOT before) AS abertas,
       count(*) FILTER (NOT now) AS encerradas,
       CAST(coalesce(sum((SELECT sum(qt_mat_bas) FROM matricula_hist f WHERE f.nu_ano_censo = c.y - 1 AND f.co_entidade = c.k))
                     FILTER (NOT now), 0) AS BIGINT) AS alunos_afetados
FROM c WHERE y IN (SELECT y FROM later) GROUP BY ALL
