-- uses: traded_bars
SELECT stock_code, count(*) AS observations,
       CASE WHEN min(market) < max(market) THEN regr_slope(own, market) END AS beta,
       CASE WHEN min(market) < max(market) AND min(own) < max(own) THEN corr(own, market) END
           AS correlation
FROM (
    SELECT stock_code, ln(close_price / close_before) AS own,
           avg(own) OVER (PARTITION BY trade_date) AS market
    FROM traded_bars WHERE bar_no > 1
)
GROUP BY stock_code HAVING observations >= 60
