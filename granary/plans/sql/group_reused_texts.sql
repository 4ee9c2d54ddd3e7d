WITH RECURSIVE
newest AS (
SELECT hk AS hub_grant_request_hk, "name", "contest", "year", "direction", "date_req", "region", "org", "inn", "ogrn", "implem_start", "implem_end", "winner", "rate", "money_req_grant", "cofunding", "total_money", "description", "goal", "tasks", "soc_signif", "pj_geo", "target_groups", "address", "web_site", "req_num", "link", "okato", "oktmo", "level", source_file, CAST(file_time AS TIMESTAMP) AS file_time FROM (
    SELECT *, md5(nullif(upper(trim(CAST(req_num AS VARCHAR), ' ')), '')) AS hk,
        row_number() OVER (PARTITION BY md5(nullif(upper(trim(CAST(req_num AS VARCHAR), ' ')), '')) ORDER BY file_time DESC, "name" NULLS FIRST, "contest" NULLS FIRST, "year" NULLS FIRST, "direction" NULLS FIRST, "date_req" NULLS FIRST, "region" NULLS FIRST, "org" NULLS FIRST, "inn" NULLS FIRST, "ogrn" NULLS FIRST, "implem_start" NULLS FIRST, "implem_end" NULLS FIRST, "winner" NULLS FIRST, "rate" NULLS FIRST, "money_req_grant" NULLS FIRST, "cofunding" NULLS FIRST, "total_money" NULLS FIRST, "description" NULLS FIRST, "goal" NULLS FIRST, "tasks" NULLS FIRST, "soc_signif" NULLS FIRST, "pj_geo" NULLS FIRST, "target_groups" NULLS FIRST, "address" NULLS FIRST, "web_site" NULLS FIRST, "req_num" NULLS FIRST, "link" NULLS FIRST, "okato" NULLS FIRST, "oktmo" NULLS FIRST, "level" NULLS FIRST, source_file) AS rn
    FROM grant_applications WHERE md5(nullif(upper(trim(CAST(req_num AS VARCHAR), ' ')), '')) IS NOT NULL
) WHERE rn = 1
),
texts AS (
    UNPIVOT (SELECT hub_grant_request_hk AS hk, description, goal, tasks, soc_signif FROM newest)
    ON description, goal, tasks, soc_signif INTO NAME text_column VALUE body
),
words AS (
    SELECT text_column, hk, list_transform(regexp_extract_all(body, '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS w FROM texts
),
sets AS (
    SELECT text_column, hk,
        list_distinct(list_transform(range(1, greatest(len(w) - 2, 1) + 1), lambda i: array_to_string(w[i:i + 2], ' '))) AS p
    FROM words WHERE len(w) > 0
),
pairs AS (
    SELECT a.text_column, a.hk AS a, b.hk AS b
    FROM sets a JOIN sets b ON a.text_column = b.text_column AND a.hk != b.hk
    WHERE len(list_intersect(a.p, b.p)) * 9 >= (len(a.p) + len(b.p)) * 4
),
reach AS (
    SELECT text_column, a AS hk, b AS other FROM pairs
    UNION
    SELECT r.text_column, r.hk, p.b FROM reach r JOIN pairs p ON p.text_column = r.text_column AND p.a = r.other
),
grouped AS (SELECT text_column, hk, least(hk, min(other)) AS group_key FROM reach GROUP BY text_column, hk)
SELECT text_column, hk AS hub_grant_request_hk, group_key,
    count(*) OVER (PARTITION BY text_column, group_key) AS group_size
FROM grouped
