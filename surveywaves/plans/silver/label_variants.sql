-- uses: stack_waves
WITH labels AS (
    SELECT pergunta, resposta, TEXT_KEY(resposta) AS answer_key, count(*) AS n
    FROM stack_waves
    WHERE pergunta IN ('genero', 'nivel', 'faixa salarial', 'regiao onde mora', 'cargo atual', 'nivel de ensino',
                       'modelo_trabalho', 'titulo no cracha')
    GROUP BY pergunta, resposta
)
SELECT *, first_value(resposta) OVER (PARTITION BY pergunta, answer_key ORDER BY n DESC, resposta) AS standard
FROM labels WHERE answer_key <> '' QUALIFY count(*) OVER (PARTITION BY pergunta, answer_key) > 1
