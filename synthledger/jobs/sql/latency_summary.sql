-- Extremes, mean and medians of call durations per layout and operation.
SELECT layout,
       operation,
       count(*) AS calls,
       min(duration_ms) AS min_ms,
       max(duration_ms) AS max_ms,
       avg(duration_ms) AS avg_ms,
       median(duration_ms) AS median_ms,
       list(duration_ms ORDER BY duration_ms)[count(*) // 2 + 1] AS upper_median_ms
FROM api_calls
WHERE isfinite(duration_ms)
GROUP BY layout, operation
