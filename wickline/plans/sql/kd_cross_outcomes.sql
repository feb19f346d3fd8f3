-- uses: kd_cross_all, traded_bars, open_days
WITH targets AS (
    SELECT *, unnest([5, 20, 60]) AS horizon,
           (SELECT count(*) FROM open_days WHERE cal_date <= trade_date) AS days_so_far
    FROM kd_cross_all
),
growths AS (
    SELECT x.*, later.close_price / crossed.close_price AS growth
    FROM targets x
    LEFT JOIN open_days ON ordinal = days_so_far + horizon
    LEFT JOIN traded_bars crossed USING (stock_code, trade_date)
    LEFT JOIN traded_bars later ON later.stock_code = x.stock_code AND later.trade_date = cal_date
)
SELECT year(trade_date)::INT AS cross_year, result, horizon, count(*) AS crosses,
       count(growth) AS measured, count(*) FILTER (growth > 1) AS rose, avg(growth) AS mean_growth
FROM growths GROUP BY 1, 2, 3
