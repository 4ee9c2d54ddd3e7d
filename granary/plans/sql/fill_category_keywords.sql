WITH RECURSIVE lab_t AS (
    SELECT *, row_number() OVER () AS _row, trim(labels) AS t FROM audience_labels
),
lab_j AS (
    SELECT *, CASE WHEN json_valid(t) THEN t
                   WHEN json_valid(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
            t, '''', '"', 'g'), '\bNone\b', 'null', 'g'), '\bTrue\b', 'true', 'g'),
            '\bFalse\b', 'false', 'g'), ',\s*([\]}])', '\1', 'g')) THEN regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
            t, '''', '"', 'g'), '\bNone\b', 'null', 'g'), '\bTrue\b', 'true', 'g'),
            '\bFalse\b', 'false', 'g'), ',\s*([\]}])', '\1', 'g') END AS j
    FROM lab_t
),
lab_items AS (
    SELECT _row, e, json_type(e) AS ty
    FROM (SELECT _row, unnest(json_extract(j, '$[*]')) AS e FROM lab_j WHERE json_type(j) = 'ARRAY')
),
lab_ints AS (
    SELECT _row, CASE
        WHEN ty IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$') AS INTEGER)
        WHEN ty = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(e, '$') AS DOUBLE)) AS INTEGER)
        WHEN ty = 'BOOLEAN' THEN CASE WHEN json_extract_string(e, '$') = 'true' THEN 1 ELSE 0 END
        WHEN ty = 'VARCHAR' AND regexp_full_match(json_extract_string(e, '$'), '\s*[+-]?[0-9]+\s*')
            THEN TRY_CAST(trim(json_extract_string(e, '$'), ' 	

') AS INTEGER)
        END AS v
    FROM lab_items
),
parsed AS (
    SELECT l._row, l.target_group_id, l.target_groups, l.labels AS raw_labels,
        coalesce((SELECT list_sort(list_distinct(list(v))) FROM lab_ints i WHERE i._row = l._row AND v IS NOT NULL), []) AS ids
    FROM lab_t l
),
texts AS (SELECT DISTINCT target_groups AS t FROM audience_labels WHERE target_groups IS NOT NULL),
members AS (
    SELECT DISTINCT p.target_groups AS t, c.category_id
    FROM (SELECT target_groups, unnest(ids) AS id FROM parsed WHERE target_groups IS NOT NULL) p
    JOIN audience_categories c ON c.category_id = p.id
),
words AS (SELECT DISTINCT t, lower(unnest(regexp_extract_all(t, '[\p{L}\p{Nd}]+'))) AS w FROM texts),
counts AS (
    SELECT c.category_id, w.w,
        (SELECT count(*) FROM members m WHERE m.category_id = c.category_id) AS n,
        (SELECT count(*) FROM texts) AS total,
        count(m.t) AS inside, count(*) - count(m.t) AS outside
    FROM (SELECT DISTINCT category_id FROM audience_categories) c
    CROSS JOIN words w
    LEFT JOIN members m ON m.category_id = c.category_id AND m.t = w.t
    GROUP BY ALL
),
weights AS (
    SELECT category_id, w, CAST(inside AS HUGEINT) * greatest(total - n, 1) - CAST(outside AS HUGEINT) * n AS weight
    FROM counts WHERE n > 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY weight DESC, w) AS place FROM weights WHERE weight > 0
)
SELECT c.category_id, c.category_name, c.category_description,
    coalesce((SELECT string_agg(w, ', ' ORDER BY place) FROM ranked r WHERE r.category_id = c.category_id AND place <= 10), '') AS keywords
FROM audience_categories c
