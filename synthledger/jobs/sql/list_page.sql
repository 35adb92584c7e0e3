-- The requested pages of the ledger, newest first. Ordering by the row compares all its columns.
WITH pages AS (
    SELECT DISTINCT coalesce(page_offset, 0) AS page_offset, coalesce(page_limit, 100) AS page_limit
    FROM api_calls
    WHERE operation = 'list_page'
), ranked AS (
    SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, entry) AS position, *
    FROM bonus_ledger AS entry
)
SELECT *
FROM pages
JOIN ranked ON position - page_offset BETWEEN 1 AND page_limit
WHERE page_offset >= 0 AND page_limit <= 10000
