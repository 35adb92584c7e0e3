-- The first 50 parameter tuples of each kind.
WITH entries AS (
    SELECT *, accounted_for_bs_profile_id AS profile FROM bonus_ledger
), active AS (
    SELECT * FROM entries WHERE cancelled = false
), tuples (kind, fields) AS (
    SELECT DISTINCT 'profile', [profile] FROM active
    UNION ALL
    SELECT DISTINCT 'owner', [bs_profile_id] FROM active
    UNION ALL
    SELECT DISTINCT 'bonus_type', [profile, bonus_type_id] FROM active
    UNION ALL
    SELECT DISTINCT 'quota', [registrar_type_id]
    FROM active
    WHERE "row" = 1 AND bs_quota_id IS NOT NULL
    UNION ALL
    SELECT 'debit', [doc_to_track_id, doc_to_track_type_id, profile, bonus_type_id,
                     coalesce(date_of_expire::VARCHAR, '2099-01-01')]
    FROM active
    WHERE amount < 0
    UNION ALL
    SELECT DISTINCT 'expiry', [profile, date_of_expire::VARCHAR] FROM entries
    UNION ALL
    SELECT DISTINCT 'registrar', [registrar_type_id, registrar_id] FROM entries
    UNION ALL
    SELECT 'id', [id] FROM entries
)
SELECT kind,
       row_number() OVER (PARTITION BY kind ORDER BY fields)::INT AS position,
       fields[1] AS p1, fields[2] AS p2, fields[3] AS p3, fields[4] AS p4, fields[5] AS p5
FROM tuples
WHERE list_count(fields) = len(fields)
QUALIFY position <= 50
