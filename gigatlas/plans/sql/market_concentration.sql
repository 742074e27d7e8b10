-- The twenty countries with most reliable postings.
SELECT row_number() OVER (ORDER BY n DESC, country)::INT AS rank, country, n AS postings,
    round((100 * n / sum(n) OVER ())::DECIMAL(30, 9), 2)::DOUBLE AS pct_share,
    round((100 * sum(n) OVER (ORDER BY n DESC) / sum(n) OVER ())::DECIMAL(30, 9), 2)::DOUBLE
        AS cumulative_pct
FROM (SELECT country, count(*) AS n FROM clean_postings
      WHERE ts_reliable AND country <> 'Unknown' GROUP BY country)
QUALIFY rank <= 20
