-- The least-squares line through the sizes and lags of past deliveries.
WITH kept AS (
    SELECT count(*) AS size, (epoch_us(ingested_at) - epoch_us(min(created_at))) / 1e6 AS lag
    FROM bonus_ledger
    GROUP BY ingested_at
    HAVING lag BETWEEN 0 AND 30
), line AS (
    SELECT regr_intercept(lag, size) AS base, regr_slope(lag, size) AS rise
    FROM kept
    HAVING count(DISTINCT size) > 1
)
SELECT count(*) AS deliveries,
       any_value(base) AS intercept,
       any_value(rise) AS slope,
       sqrt(avg((lag - base - rise * size) ** 2)) AS rmse
FROM kept
LEFT JOIN line ON true
