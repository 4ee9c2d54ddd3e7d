WITH RECURSIVE pairs AS (
    SELECT DISTINCT inn, ogrn FROM grant_applications
    WHERE (inn IS NULL OR length(inn) <= 12) AND (ogrn IS NULL OR length(ogrn) <= 20)
),
hits AS (
    SELECT p.inn, p.ogrn, l.status FROM pairs p JOIN lookup_log l
      ON (p.inn = l.old_inn AND p.ogrn = l.old_ogrn) OR p.inn = l.resolved_inn OR p.ogrn = l.resolved_ogrn
),
flags AS (
    SELECT p.inn, p.ogrn, count(h.status) AS n_hits,
        coalesce(bool_or(h.status = 'error'), false) AS has_error,
        coalesce(bool_or(h.status = 'success'), false) AS has_success
    FROM pairs p LEFT JOIN hits h ON h.inn IS NOT DISTINCT FROM p.inn AND h.ogrn IS NOT DISTINCT FROM p.ogrn
    GROUP BY p.inn, p.ogrn
),
pending AS (
    SELECT inn, ogrn FROM flags WHERE n_hits = 0 OR has_error
)
SELECT CAST(row_number() OVER (ORDER BY inn NULLS LAST, ogrn NULLS LAST) AS INTEGER) AS rank, inn, ogrn FROM (
    SELECT inn, ogrn FROM pending ORDER BY inn NULLS LAST, ogrn NULLS LAST LIMIT 1000
)
