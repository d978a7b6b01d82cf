-- Lines of routed members with more fields than their header (DuckDB), to check
-- the Spark job.  Fields are counted after removing double-quoted spans.
WITH patterns(tabela, pattern) AS (
    VALUES ('escolas', '(?i)(microdados.*escolas|tabela_escola|ed_basica).*\.csv$'),
           ('turmas', '(?i)(turmas|tabela_turma).*\.csv$'),
           ('matriculas', '(?i)matricula.*\.csv$')
), routed AS (
    SELECT DISTINCT zip_id, posicao FROM (
        SELECT m.zip_id, p.tabela, min(m.posicao) AS posicao
        FROM zip_membros m JOIN patterns p ON regexp_matches(m.membro, p.pattern)
        GROUP BY m.zip_id, p.tabela)
), counted AS (
    SELECT c.zip_id, c.posicao, c.n_linha, c.linha,
           length(regexp_replace(c.linha, '"[^"]*"', '', 'g'))
             - length(replace(regexp_replace(c.linha, '"[^"]*"', '', 'g'), ';', '')) + 1 AS n
    FROM csv_linhas c JOIN routed r ON c.zip_id = r.zip_id AND c.posicao = r.posicao
), headers AS (
    SELECT zip_id, posicao, n AS n_cabecalho FROM counted WHERE n_linha = 1
)
SELECT c.zip_id, c.posicao, c.n_linha, CAST(c.n AS INT) AS n_campos, CAST(h.n_cabecalho AS INT) AS n_cabecalho
FROM counted c JOIN headers h ON c.zip_id = h.zip_id AND c.posicao = h.posicao
WHERE c.n_linha > 1 AND c.linha <> '' AND c.n > h.n_cabecalho
