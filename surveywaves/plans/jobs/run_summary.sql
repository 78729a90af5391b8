-- uses: declared_columns, declared_records, question_columns, gold_tables, gold_work_model
SELECT 'bronze/' || ano_pesquisa AS item, 'linhas' AS medida, count(response_id) AS valor
FROM wave_headers LEFT JOIN responses USING (ano_pesquisa) GROUP BY ALL
UNION ALL SELECT 'bronze/' || ano_pesquisa, 'colunas', len(headers) FROM wave_headers
UNION ALL SELECT 'bronze/_mapeamento_colunas', 'linhas', count(*) FROM declared_columns
UNION ALL SELECT 'silver', 'linhas', count(*) FROM declared_records
UNION ALL SELECT 'silver', 'colunas', count(DISTINCT pergunta) + 1 FROM question_columns
UNION ALL SELECT 'silver', 'perguntas_completas', count(DISTINCT pergunta_normalizada) FROM declared_columns
WHERE status IN ('safe', 'ambiguous')
UNION ALL SELECT 'silver', 'perguntas_seguras', count(DISTINCT pergunta_normalizada) FROM declared_columns
WHERE status = 'safe'
UNION ALL SELECT 'gold/' || tabela, 'linhas', linhas FROM gold_tables
UNION ALL SELECT 'gold/' || tabela, 'anos_presentes',
                 CASE WHEN linhas IS NOT NULL THEN (SELECT count(DISTINCT ano_pesquisa) FROM gold_work_model) END
          FROM gold_tables WHERE tabela = 'modelo_trabalho'
