WITH RECURSIVE apps AS (
    SELECT DISTINCT "name", "contest", "year", "direction", "date_req", "region", "org", "inn", "ogrn", "implem_start", "implem_end", "winner", "rate", "money_req_grant", "cofunding", "total_money", "description", "goal", "tasks", "soc_signif", "pj_geo", "target_groups", "address", "web_site", "req_num", "link", "okato", "oktmo", "level",
        source_file AS record_source,
        CAST(file_time AS TIMESTAMP) AS load_datetime
    FROM grant_applications
),
m AS (
    SELECT a.req_num, a.inn AS a_inn, a.ogrn AS a_ogrn, a.web_site,
        a.record_source AS a_src, a.load_datetime AS a_ldts,
        l.id AS log_id, l.resolved_inn, l.resolved_ogrn, l.response, l.status,
        l.record_source AS l_src, CAST(l.load_datetime AS TIMESTAMP) AS l_ldts,
        CASE WHEN a.inn = l.old_inn AND a.ogrn = l.old_ogrn THEN 1
             WHEN a.inn = l.resolved_inn THEN 2 ELSE 3 END AS first_rule
    FROM apps a JOIN lookup_log l
      ON (a.inn = l.old_inn AND a.ogrn = l.old_ogrn)
      OR a.inn = l.resolved_inn
      OR (a.ogrn = l.resolved_ogrn AND l.status = 'success')
)
SELECT a_src AS source_file, req_num, a_inn AS inn, a_ogrn AS ogrn, log_id, first_rule FROM m
