WITH c AS (SELECT * FROM {part_fiscal_calendar}),
wk AS (SELECT fiscal_week_key, dense_rank() OVER (ORDER BY min(d), fiscal_week_key) AS r FROM c GROUP BY fiscal_week_key),
pe AS (SELECT fiscal_period_key, dense_rank() OVER (ORDER BY min(d), fiscal_period_key) AS r FROM c GROUP BY fiscal_period_key),
qu AS (SELECT fiscal_quarter_key, dense_rank() OVER (ORDER BY min(d), fiscal_quarter_key) AS r FROM c GROUP BY fiscal_quarter_key),
ye AS (SELECT fiscal_year, dense_rank() OVER (ORDER BY min(d), fiscal_year) AS r FROM c GROUP BY fiscal_year)
SELECT c.*, wk.r AS week_rank, pe.r AS period_rank, qu.r AS quarter_rank, ye.r AS year_rank
FROM c JOIN wk USING (fiscal_week_key) JOIN pe USING (fiscal_period_key) JOIN qu USING (fiscal_quarter_key) JOIN ye USING (fiscal_year)
