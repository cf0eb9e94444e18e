WITH r AS (SELECT * FROM {part_fiscal_ranked}),
p AS (SELECT max(period_rank) AS pr FROM r WHERE closed_ind),
y AS (SELECT max(year_rank) AS yr FROM (SELECT year_rank FROM r GROUP BY year_rank HAVING bool_and(closed_ind)))
SELECT r.date_key, CAST(r.period_rank - p.pr AS INTEGER) AS closed_period_index,
       CAST(r.year_rank - y.yr AS INTEGER) AS closed_year_index
FROM r, p, y
