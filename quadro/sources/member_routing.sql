-- Member routing of every archive (DuckDB), to check the Spark job: per archive and
-- table the lowest-position member whose path matches the table's pattern.
WITH patterns(tabela, pattern) AS (
    VALUES ('escolas', '(?i)(microdados.*escolas|tabela_escola|ed_basica).*\.csv$'),
           ('turmas', '(?i)(turmas|tabela_turma).*\.csv$'),
           ('matriculas', '(?i)matricula.*\.csv$')
), hits AS (
    SELECT m.zip_id, p.tabela, min(m.posicao) AS posicao
    FROM zip_membros m JOIN patterns p ON regexp_matches(m.membro, p.pattern)
    GROUP BY m.zip_id, p.tabela
), archives AS (
    SELECT DISTINCT zip_id FROM zip_membros
)
SELECT a.zip_id, p.tabela, h.posicao, m.membro
FROM archives a CROSS JOIN patterns p
LEFT JOIN hits h ON h.zip_id = a.zip_id AND h.tabela = p.tabela
LEFT JOIN zip_membros m ON m.zip_id = h.zip_id AND m.posicao = h.posicao
