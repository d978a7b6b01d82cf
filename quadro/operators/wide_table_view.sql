-- Definition of the published wide-table view (Spark SQL).  {escolas},
-- {turmas} and {matriculas} name the silver tables.  Fact rows are counted and
-- summed per key first; a school row then stands for max(t,1) * max(m,1)
-- joined rows, which equals the plain left join and aggregate exactly.  Many
-- schools are spread by a hint, so that no task joins too many keys.
WITH turmas_por_chave AS (
    SELECT nu_ano_censo, co_entidade, count(1) AS t_rows, sum(qt_tur_bas) AS t_sum
    FROM {turmas}
    WHERE nu_ano_censo IS NOT NULL AND co_entidade IS NOT NULL
    GROUP BY nu_ano_censo, co_entidade
), matriculas_por_chave AS (
    SELECT nu_ano_censo, co_entidade, count(1) AS m_rows, sum(qt_mat_bas) AS m_sum
    FROM {matriculas}
    WHERE nu_ano_censo IS NOT NULL AND co_entidade IS NOT NULL
    GROUP BY nu_ano_censo, co_entidade
), escolas_ativas AS (
    SELECT e.nu_ano_censo, e.co_entidade, e.sg_uf, e.tp_dependencia, e.tp_localizacao,
           coalesce(e.in_internet = 1, false) AS c_internet,
           coalesce(e.in_banda_larga = 1, false) AS c_banda_larga,
           coalesce(e.in_agua_potavel = 1, false) AS c_agua_potavel,
           coalesce(e.in_energia_inexistente = 0, false) AS c_energia,
           coalesce(e.in_acessibilidade_corrimao = 1, false)
             OR coalesce(e.in_acessibilidade_elevador = 1, false)
             OR coalesce(e.in_acessibilidade_pisos_tateis = 1, false)
             OR coalesce(e.in_acessibilidade_rampas = 1, false)
             OR coalesce(e.in_acessibilidade_vao_livre = 1, false)
             OR coalesce(e.in_acessibilidade_sinalizacao_tatil = 1, false) AS c_acessibilidade,
           coalesce(t.t_rows, 1) AS wt, coalesce(m.m_rows, 1) AS wm, t.t_sum, m.m_sum
    FROM (SELECT {partes} * FROM {escolas} WHERE tp_situacao_funcionamento = 1) e
    LEFT JOIN turmas_por_chave t ON e.nu_ano_censo = t.nu_ano_censo AND e.co_entidade = t.co_entidade
    LEFT JOIN matriculas_por_chave m ON e.nu_ano_censo = m.nu_ano_censo AND e.co_entidade = m.co_entidade
), grupos AS (
    SELECT nu_ano_censo, sg_uf, tp_dependencia, tp_localizacao,
           count(DISTINCT co_entidade) AS n,
           sum(t_sum * wm) AS tt,
           sum(m_sum * wt) AS tm,
           sum(CASE WHEN c_internet THEN wt * wm ELSE 0 END) AS n_internet,
           sum(CASE WHEN c_banda_larga THEN wt * wm ELSE 0 END) AS n_banda_larga,
           sum(CASE WHEN c_agua_potavel THEN wt * wm ELSE 0 END) AS n_agua_potavel,
           sum(CASE WHEN c_energia THEN wt * wm ELSE 0 END) AS n_energia,
           sum(CASE WHEN c_acessibilidade THEN wt * wm ELSE 0 END) AS n_acessibilidade,
           sum(CASE WHEN c_internet AND c_banda_larga AND c_energia THEN wt * wm ELSE 0 END) AS n_conectada
    FROM escolas_ativas
    GROUP BY nu_ano_censo, sg_uf, tp_dependencia, tp_localizacao
)
SELECT nu_ano_censo, sg_uf,
       CASE tp_dependencia WHEN 1 THEN 'Federal' WHEN 2 THEN 'Estadual' WHEN 3 THEN 'Municipal'
                           WHEN 4 THEN 'Privada' ELSE 'Não Informado' END AS ds_dependencia,
       CASE tp_localizacao WHEN 1 THEN 'Urbana' WHEN 2 THEN 'Rural' ELSE 'Não Informado' END AS ds_localizacao,
       n AS total_escolas, tt AS total_turmas, tm AS total_matriculas,
       CAST(round(try_divide(CAST(100 * n_internet AS DECIMAL(20, 0)), CAST(n AS DECIMAL(20, 0))), 2) AS DECIMAL(23, 2)) AS pct_com_internet,
       CAST(round(try_divide(CAST(100 * n_banda_larga AS DECIMAL(20, 0)), CAST(n AS DECIMAL(20, 0))), 2) AS DECIMAL(23, 2)) AS pct_com_banda_larga,
       CAST(round(try_divide(CAST(100 * n_agua_potavel AS DECIMAL(20, 0)), CAST(n AS DECIMAL(20, 0))), 2) AS DECIMAL(23, 2)) AS pct_com_agua_potavel,
       CAST(round(try_divide(CAST(100 * n_energia AS DECIMAL(20, 0)), CAST(n AS DECIMAL(20, 0))), 2) AS DECIMAL(23, 2)) AS pct_com_energia,
       CAST(round(try_divide(CAST(100 * n_acessibilidade AS DECIMAL(20, 0)), CAST(n AS DECIMAL(20, 0))), 2) AS DECIMAL(23, 2)) AS pct_com_acessibilidade,
       CAST(round(try_divide(CAST(100 * n_conectada AS DECIMAL(20, 0)), CAST(n AS DECIMAL(20, 0))), 2) AS DECIMAL(23, 2)) AS pct_escolas_conectadas,
       CAST(round(try_divide(CAST(tt AS DECIMAL(20, 0)), CAST(n AS DECIMAL(20, 0))), 2) AS DECIMAL(23, 2)) AS media_turmas_escola,
       CAST(round(try_divide(CAST(tm AS DECIMAL(20, 0)), CAST(n AS DECIMAL(20, 0))), 2) AS DECIMAL(23, 2)) AS media_alunos_escola,
       CAST(round(try_divide(CAST(tm AS DECIMAL(20, 0)), CAST(tt AS DECIMAL(20, 0))), 2) AS DECIMAL(23, 2)) AS razao_alunos_turma
FROM grupos
