-- uses: declared_records
SELECT ano_pesquisa, make_timestamp(epoch_us(submitted_at))::DATE AS submitted_on, count(*) AS deliveries,
       count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 86400000000) AS late_count,
       count(*) FILTER (len(cells) < width) AS short_count
FROM (SELECT DISTINCT ON (response_id, received_at) * FROM declared_records) GROUP BY ALL
