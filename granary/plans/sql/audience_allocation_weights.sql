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
known AS (
    SELECT target_group_id, category_id FROM (SELECT target_group_id, unnest(ids) AS category_id FROM parsed)
    WHERE category_id IN (SELECT category_id FROM audience_categories)
),
cnt AS (
    SELECT i.target_group_id, count(k.category_id) AS n
    FROM (SELECT DISTINCT target_group_id FROM audience_labels) i
    LEFT JOIN known k USING (target_group_id) GROUP BY 1
)
SELECT DISTINCT c.target_group_id, CAST(coalesce(k.category_id, -1000) AS INTEGER) AS audience_category_id,
    CAST(substr(lpad(CAST((CASE WHEN n = 0 THEN CAST(100000000000000000000 AS HUGEINT) ELSE (CAST(200000000000000000000 AS HUGEINT) + n) // (2 * n) END) AS VARCHAR), 21, '0'), 1, 1) || '.' || substr(lpad(CAST((CASE WHEN n = 0 THEN CAST(100000000000000000000 AS HUGEINT) ELSE (CAST(200000000000000000000 AS HUGEINT) + n) // (2 * n) END) AS VARCHAR), 21, '0'), 2) AS DECIMAL(21,20)) AS allocation_weight, c.n AS n_categories
FROM cnt c LEFT JOIN known k USING (target_group_id)
