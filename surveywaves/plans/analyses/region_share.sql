-- uses: report_region_totals
SELECT regiao, total, floor(1000 * total / sum(total) OVER () + 0.5) / 10 AS percentual FROM report_region_totals
