SELECT hk AS hub_grant_request_hk, "name", "contest", "year", "direction", "date_req", "region", "org", "inn", "ogrn", "implem_start", "implem_end", "winner", "rate", "money_req_grant", "cofunding", "total_money", "description", "goal", "tasks", "soc_signif", "pj_geo", "target_groups", "address", "web_site", "req_num", "link", "okato", "oktmo", "level", source_file, CAST(file_time AS TIMESTAMP) AS file_time FROM (
    SELECT *, md5(nullif(upper(trim(CAST(req_num AS VARCHAR), ' ')), '')) AS hk,
        row_number() OVER (PARTITION BY md5(nullif(upper(trim(CAST(req_num AS VARCHAR), ' ')), '')) ORDER BY file_time DESC, "name" NULLS FIRST, "contest" NULLS FIRST, "year" NULLS FIRST, "direction" NULLS FIRST, "date_req" NULLS FIRST, "region" NULLS FIRST, "org" NULLS FIRST, "inn" NULLS FIRST, "ogrn" NULLS FIRST, "implem_start" NULLS FIRST, "implem_end" NULLS FIRST, "winner" NULLS FIRST, "rate" NULLS FIRST, "money_req_grant" NULLS FIRST, "cofunding" NULLS FIRST, "total_money" NULLS FIRST, "description" NULLS FIRST, "goal" NULLS FIRST, "tasks" NULLS FIRST, "soc_signif" NULLS FIRST, "pj_geo" NULLS FIRST, "target_groups" NULLS FIRST, "address" NULLS FIRST, "web_site" NULLS FIRST, "req_num" NULLS FIRST, "link" NULLS FIRST, "okato" NULLS FIRST, "oktmo" NULLS FIRST, "level" NULLS FIRST, source_file) AS rn
    FROM grant_applications WHERE md5(nullif(upper(trim(CAST(req_num AS VARCHAR), ' ')), '')) IS NOT NULL
) WHERE rn = 1
