-- The requested pages of each profile, newest first. Ordering by the row compares all its columns.
WITH pages AS (
    SELECT DISTINCT profile_id,
                    coalesce(page_offset, 0) AS page_offset,
                    coalesce(page_limit, 20) AS page_limit
    FROM api_calls
    WHERE operation = 'profile_page'
), ranked AS (
    SELECT row_number() OVER (
               PARTITION BY accounted_for_bs_profile_id ORDER BY date DESC NULLS LAST, entry
           ) AS position,
           *
    FROM bonus_ledger AS entry
)
SELECT page_offset, page_limit, ranked.*
FROM pages
JOIN ranked ON accounted_for_bs_profile_id = profile_id
WHERE position - page_offset BETWEEN 1 AND page_limit AND page_offset >= 0 AND page_limit <= 10000
