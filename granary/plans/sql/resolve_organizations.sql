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
),
ids AS (
    SELECT inn, ogrn, CASE WHEN regexp_replace(inn, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND length(regexp_replace(inn, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <= 300 THEN regexp_replace(inn, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS c_inn, CASE WHEN regexp_replace(ogrn, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') <> '' AND length(regexp_replace(ogrn, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) <= 300 THEN regexp_replace(ogrn, '^[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS c_ogrn FROM pending
),
by_ogrn AS (
    SELECT data.ogrn AS id, count(*) AS n, list({'value': value, 'data': data} ORDER BY entry_id) AS c
    FROM registry_entries GROUP BY 1
),
by_inn AS (
    SELECT data.inn AS id, count(*) AS n, list({'value': value, 'data': data} ORDER BY entry_id) AS c
    FROM registry_entries GROUP BY 1
),
fail AS (SELECT query, min(message) AS msg FROM registry_failures GROUP BY 1),
dec AS (
    SELECT ids.inn, ids.ogrn,
        (ids.c_ogrn IS NOT NULL AND fo.msg IS NULL AND coalesce(o.n, 0) > 0) AS use_ogrn,
        o.n AS o_n, o.c AS o_c, i.n AS i_n, i.c AS i_c, fi.msg AS i_msg, ids.c_inn
    FROM ids
    LEFT JOIN by_ogrn o ON o.id = ids.c_ogrn
    LEFT JOIN fail fo ON fo.query = ids.c_ogrn
    LEFT JOIN by_inn i ON i.id = ids.c_inn
    LEFT JOIN fail fi ON fi.query = ids.c_inn
),
st AS (
    SELECT *,
        CASE WHEN use_ogrn THEN (CASE WHEN o_n = 1 THEN 'success' ELSE 'multiple_found' END)
             WHEN c_inn IS NULL THEN 'not_found'
             WHEN i_msg IS NOT NULL THEN 'error'
             WHEN i_n = 1 THEN 'success'
             WHEN i_n > 1 THEN 'multiple_found'
             ELSE 'not_found' END AS status,
        CASE WHEN use_ogrn THEN o_c ELSE i_c END AS cands
    FROM dec
)
SELECT inn AS old_inn, ogrn AS old_ogrn,
    CASE WHEN status = 'success' THEN cands[1].data.inn END AS resolved_inn,
    CASE WHEN status = 'success' THEN cands[1].data.ogrn END AS resolved_ogrn,
    CAST(CASE WHEN status IN ('success', 'multiple_found') THEN len(cands) ELSE 0 END AS INTEGER) AS organizations_count,
    CASE WHEN status IN ('success', 'multiple_found') THEN CAST(to_json(cands) AS VARCHAR)
         WHEN status = 'not_found' THEN '[]' END AS response,
    status,
    CASE WHEN status = 'error' THEN i_msg END AS error
FROM st
