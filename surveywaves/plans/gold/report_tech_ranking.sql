-- uses: gold_tech_adoption
SELECT (row_number() OVER (ORDER BY pct_adocao DESC, tecnologia))::INTEGER AS ordem, * FROM gold_tech_adoption
