SELECT source_file, req_num, column_name, CAST(max(len) AS INTEGER) AS max_length, CAST(max(lim) AS INTEGER) AS length_limit FROM (
    SELECT source_file, req_num, 'name' AS column_name, length("name") AS len, 2000 AS lim FROM grant_applications WHERE length("name") > 2000
UNION ALL
    SELECT source_file, req_num, 'contest' AS column_name, length("contest") AS len, 50 AS lim FROM grant_applications WHERE length("contest") > 50
UNION ALL
    SELECT source_file, req_num, 'direction' AS column_name, length("direction") AS len, 250 AS lim FROM grant_applications WHERE length("direction") > 250
UNION ALL
    SELECT source_file, req_num, 'region' AS column_name, length("region") AS len, 50 AS lim FROM grant_applications WHERE length("region") > 50
UNION ALL
    SELECT source_file, req_num, 'org' AS column_name, length("org") AS len, 500 AS lim FROM grant_applications WHERE length("org") > 500
UNION ALL
    SELECT source_file, req_num, 'inn' AS column_name, length("inn") AS len, 20 AS lim FROM grant_applications WHERE length("inn") > 20
UNION ALL
    SELECT source_file, req_num, 'ogrn' AS column_name, length("ogrn") AS len, 20 AS lim FROM grant_applications WHERE length("ogrn") > 20
UNION ALL
    SELECT source_file, req_num, 'description' AS column_name, length("description") AS len, 5000 AS lim FROM grant_applications WHERE length("description") > 5000
UNION ALL
    SELECT source_file, req_num, 'goal' AS column_name, length("goal") AS len, 3000 AS lim FROM grant_applications WHERE length("goal") > 3000
UNION ALL
    SELECT source_file, req_num, 'tasks' AS column_name, length("tasks") AS len, 8000 AS lim FROM grant_applications WHERE length("tasks") > 8000
UNION ALL
    SELECT source_file, req_num, 'soc_signif' AS column_name, length("soc_signif") AS len, 5000 AS lim FROM grant_applications WHERE length("soc_signif") > 5000
UNION ALL
    SELECT source_file, req_num, 'pj_geo' AS column_name, length("pj_geo") AS len, 2000 AS lim FROM grant_applications WHERE length("pj_geo") > 2000
UNION ALL
    SELECT source_file, req_num, 'target_groups' AS column_name, length("target_groups") AS len, 8000 AS lim FROM grant_applications WHERE length("target_groups") > 8000
UNION ALL
    SELECT source_file, req_num, 'address' AS column_name, length("address") AS len, 250 AS lim FROM grant_applications WHERE length("address") > 250
UNION ALL
    SELECT source_file, req_num, 'web_site' AS column_name, length("web_site") AS len, 1000 AS lim FROM grant_applications WHERE length("web_site") > 1000
UNION ALL
    SELECT source_file, req_num, 'req_num' AS column_name, length("req_num") AS len, 50 AS lim FROM grant_applications WHERE length("req_num") > 50
UNION ALL
    SELECT source_file, req_num, 'link' AS column_name, length("link") AS len, 250 AS lim FROM grant_applications WHERE length("link") > 250
UNION ALL
    SELECT source_file, req_num, 'okato' AS column_name, length("okato") AS len, 8 AS lim FROM grant_applications WHERE length("okato") > 8
UNION ALL
    SELECT source_file, req_num, 'oktmo' AS column_name, length("oktmo") AS len, 8 AS lim FROM grant_applications WHERE length("oktmo") > 8
UNION ALL
    SELECT source_file, req_num, 'level' AS column_name, length("level") AS len, 50 AS lim FROM grant_applications WHERE length("level") > 50
) GROUP BY 1, 2, 3
