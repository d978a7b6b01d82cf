-- Operating schools by year with their size, change and place among their peers.
WITH escola AS (
    SELECT nu_ano_censo, co_entidade, min(sg_uf) AS sg_uf, min(tp_dependencia) AS tp_dependencia,
           min(tp_localizacao) AS tp_localizacao
    FROM escola_hist WHERE tp_situacao_funcionamento = 1 GROUP BY ALL
), perfil AS (
    SELECT e.*,
           (SELECT sum(qt_tur_bas) FROM turma_hist t
            WHERE t.nu_ano_censo = e.nu_ano_censo AND t.co_entidade = e.co_entidade) AS turmas,
           (SELECT sum(qt_mat_bas) FROM matricula_hist m
            WHERE m.nu_ano_censo = e.nu_ano_censo AND m.co_entidade = e.co_entidade) AS alunos
    FROM escola e
), medida AS (
    SELECT *, CAST((200 * alunos + turmas) // (2 * nullif(turmas, 0)) AS DECIMAL(20, 0)) * 0.01 AS alunos_turma FROM perfil
)
SELECT a.nu_ano_censo, a.co_entidade, a.sg_uf, a.tp_dependencia, a.tp_localizacao, a.turmas, a.alunos, a.alunos_turma,
       a.alunos - b.alunos AS variacao,
       CASE WHEN a.alunos_turma IS NOT NULL THEN count(a.alunos_turma) OVER pares END AS pares,
       CASE WHEN a.alunos_turma IS NOT NULL THEN rank() OVER (pares ORDER BY a.alunos_turma DESC NULLS LAST) END AS posicao
FROM medida a LEFT JOIN medida b ON b.co_entidade = a.co_entidade AND b.nu_ano_censo = a.nu_ano_censo - 1
WINDOW pares AS (PARTITION BY a.nu_ano_censo, a.sg_uf, a.tp_dependencia, a.tp_localizacao)
