-- uses: gold_salary_by_level, previous_waves
SELECT now.ano_pesquisa, now.nivel, now.mediana, before.mediana AS previous_mediana,
       100 * (now.mediana - before.mediana) / before.mediana AS change_pct
FROM gold_salary_by_level now JOIN previous_waves USING (ano_pesquisa)
LEFT JOIN gold_salary_by_level before ON before.ano_pesquisa = previous AND before.nivel = now.nivel
WHERE now.nivel IS NOT NULL
