-- Wide table over the school, class-count and enrolment-count history, written
-- as the plain left join and aggregate (DuckDB).  Used to check the Spark job.
-- Rounding is done in integers: round half away from zero to two places.
WITH joined AS (
    SELECT e.nu_ano_censo, e.sg_uf, e.tp_dependencia, e.tp_localizacao, e.co_entidade,
           e.in_internet, e.in_banda_larga, e.in_agua_potavel, e.in_energia_inexistente,
           e.in_acessibilidade_corrimao, e.in_acessibilidade_elevador,
           e.in_acessibilidade_pisos_tateis, e.in_acessibilidade_rampas,
           e.in_acessibilidade_vao_livre, e.in_acessibilidade_sinalizacao_tatil,
           t.qt_tur_bas, m.qt_mat_bas
    FROM escola_hist e
    LEFT JOIN turma_hist t ON e.co_entidade = t.co_entidade AND e.nu_ano_censo = t.nu_ano_censo
    LEFT JOIN matricula_hist m ON e.co_entidade = m.co_entidade AND e.nu_ano_censo = m.nu_ano_censo
    WHERE e.tp_situacao_funcionamento = 1
), grouped AS (
    SELECT nu_ano_censo, sg_uf, tp_dependencia, tp_localizacao,
           count(DISTINCT co_entidade) AS n,
           CAST(sum(qt_tur_bas) AS BIGINT) AS tt,
           CAST(sum(qt_mat_bas) AS BIGINT) AS tm,
           count(CASE WHEN in_internet = 1 THEN 1 END) AS c_internet,
           count(CASE WHEN in_banda_larga = 1 THEN 1 END) AS c_banda,
           count(CASE WHEN in_agua_potavel = 1 THEN 1 END) AS c_agua,
           count(CASE WHEN in_energia_inexistente = 0 THEN 1 END) AS c_energia,
           count(CASE WHEN coalesce(in_acessibilidade_corrimao, 0) = 1
                        OR coalesce(in_acessibilidade_elevador, 0) = 1
                        OR coalesce(in_acessibilidade_pisos_tateis, 0) = 1
                        OR coalesce(in_acessibilidade_rampas, 0) = 1
                        OR coalesce(in_acessibilidade_vao_livre, 0) = 1
                        OR coalesce(in_acessibilidade_sinalizacao_tatil, 0) = 1 THEN 1 END) AS c_acess,
           count(CASE WHEN in_internet = 1 AND in_banda_larga = 1 AND in_energia_inexistente = 0
                      THEN 1 END) AS c_conectada
    FROM joined
    GROUP BY nu_ano_censo, sg_uf, tp_dependencia, tp_localizacao
), rounded AS (
    SELECT *,
           -- q(a, b) = round(a / b, 2) half away from zero, as an integer count of hundredths
           CASE WHEN n = 0 THEN NULL ELSE (200 * 100 * CAST(c_internet AS HUGEINT) + n) // (2 * n) END AS q_internet,
           CASE WHEN n = 0 THEN NULL ELSE (200 * 100 * CAST(c_banda AS HUGEINT) + n) // (2 * n) END AS q_banda,
           CASE WHEN n = 0 THEN NULL ELSE (200 * 100 * CAST(c_agua AS HUGEINT) + n) // (2 * n) END AS q_agua,
           CASE WHEN n = 0 THEN NULL ELSE (200 * 100 * CAST(c_energia AS HUGEINT) + n) // (2 * n) END AS q_energia,
           CASE WHEN n = 0 THEN NULL ELSE (200 * 100 * CAST(c_acess AS HUGEINT) + n) // (2 * n) END AS q_acess,
           CASE WHEN n = 0 THEN NULL ELSE (200 * 100 * CAST(c_conectada AS HUGEINT) + n) // (2 * n) END AS q_conectada,
           CASE WHEN n = 0 OR tt IS NULL THEN NULL
                ELSE sign(tt) * ((200 * abs(CAST(tt AS HUGEINT)) + n) // (2 * n)) END AS q_turmas,
           CASE WHEN n = 0 OR tm IS NULL THEN NULL
                ELSE sign(tm) * ((200 * abs(CAST(tm AS HUGEINT)) + n) // (2 * n)) END AS q_alunos,
           CASE WHEN tt IS NULL OR tt = 0 OR tm IS NULL THEN NULL
                ELSE sign(tm) * sign(tt) * ((200 * abs(CAST(tm AS HUGEINT)) + abs(tt)) // (2 * abs(tt))) END AS q_razao
    FROM grouped
)
SELECT nu_ano_censo, sg_uf,
       CASE tp_dependencia WHEN 1 THEN 'Federal' WHEN 2 THEN 'Estadual' WHEN 3 THEN 'Municipal'
                           WHEN 4 THEN 'Privada' ELSE 'Não Informado' END AS ds_dependencia,
       CASE tp_localizacao WHEN 1 THEN 'Urbana' WHEN 2 THEN 'Rural' ELSE 'Não Informado' END AS ds_localizacao,
       CAST(n AS BIGINT) AS total_escolas, tt AS total_turmas, tm AS total_matriculas,
       CAST(CAST(q_internet AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2)) AS pct_com_internet,
       CAST(CAST(q_banda AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2)) AS pct_com_banda_larga,
       CAST(CAST(q_agua AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2)) AS pct_com_agua_potavel,
       CAST(CAST(q_energia AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2)) AS pct_com_energia,
       CAST(CAST(q_acess AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2)) AS pct_com_acessibilidade,
       CAST(CAST(q_conectada AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2)) AS pct_escolas_conectadas,
       CAST(CAST(q_turmas AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2)) AS media_turmas_escola,
       CAST(CAST(q_alunos AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2)) AS media_alunos_escola,
       CAST(CAST(q_razao AS DECIMAL(23, 0)) * 0.01 AS DECIMAL(23, 2)) AS razao_alunos_turma
FROM rounded
