-- Operating schools without basic services per year and municipality (DuckDB).
WITH s AS (
    SELECT nu_ano_censo, co_municipio, co_entidade,
           coalesce(max(in_internet), 0) = 1 AS internet, coalesce(max(in_agua_potavel), 0) = 1 AS agua,
           coalesce(min(in_energia_inexistente), 1) = 0 AS energia,
           greatest(max(in_acessibilidade_corrimao), max(in_acessibilidade_elevador), max(in_acessibilidade_pisos_tateis),
                    max(in_acessibilidade_rampas), max(in_acessibilidade_vao_livre), max(in_acessibilidade_sinalizacao_tatil), 0) = 1 AS acessivel
    FROM escola_hist WHERE tp_situacao_funcionamento = 1 GROUP BY ALL
), m AS (SELECT s.*, (SELECT sum(qt_mat_bas) FROM matricula_hist f
                      WHERE f.nu_ano_censo = s.nu_ano_censo AND f.co_entidade = s.co_entidade) AS n FROM s)
SELECT nu_ano_censo, co_municipio, count(*) AS escolas, count(*) FILTER (NOT internet) AS sem_internet,
       count(*) FILTER (NOT agua) AS sem_agua, count(*) FILTER (NOT energia) AS sem_energia,
       count(*) FILTER (NOT acessivel) AS sem_acessibilidade, CAST(coalesce(sum(n), 0) AS BIGINT) AS alunos,
       CAST(coalesce(sum(n) FILTER (NOT internet), 0) AS BIGINT) AS alunos_sem_internet
FROM m GROUP BY ALL
