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
),
vreg AS (
    SELECT req_num, resolved_inn AS inn, resolved_ogrn AS ogrn, 'APPLICANT' AS role_code,
        coalesce(json_extract_string(response, '$[0].data.name.short_with_opf'), json_extract_string(response, '$[0].data.name.full_with_opf')) AS company_name,
        json_extract_string(response, '$[0].data.address.data.region_with_type') AS region,
        coalesce(json_extract_string(response, '$[0].data.address.data.city_type_full'), json_extract_string(response, '$[0].data.address.data.settlement_type_full')) AS city_or_settlement_type,
        coalesce(json_extract_string(response, '$[0].data.address.data.city_with_type'), json_extract_string(response, '$[0].data.address.data.settlement_with_type')) AS city_or_settlement,
        json_extract_string(response, '$[0].data.address.data.street_with_type') AS street,
        concat_ws(' ', json_extract_string(response, '$[0].data.address.data.house_type'), json_extract_string(response, '$[0].data.address.data.house')) AS house,
        l_src AS record_source, greatest(a_ldts, l_ldts) AS load_datetime,
        a_ldts, a_src
    FROM m
),
sreg AS (
    SELECT *,
        inn || '_' || role_code AS org_with_role_key,
        load_datetime AS start_date, load_datetime AS effective_from,
        TIMESTAMP '9999-12-31 23:59:59' AS end_date,
        md5(nullif(upper(trim(CAST(req_num AS VARCHAR), ' ')), '')) AS hub_grant_request_hk,
        md5(nullif(upper(trim(CAST(inn AS VARCHAR), ' ')), '')) AS hub_organization_hk,
        CASE WHEN nullif(upper(trim(CAST(inn AS VARCHAR), ' ')), '') IS NULL AND nullif(upper(trim(CAST(req_num AS VARCHAR), ' ')), '') IS NULL AND nullif(upper(trim(CAST(role_code AS VARCHAR), ' ')), '') IS NULL THEN NULL ELSE md5(coalesce(nullif(upper(trim(CAST(inn AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(req_num AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(role_code AS VARCHAR), ' ')), ''), '^^')) END AS link_grant_request_organization_hk,
        md5(coalesce(nullif(upper(trim(CAST("city_or_settlement" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("city_or_settlement_type" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("company_name" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("house" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("ogrn" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("region" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("street" AS VARCHAR), ' ')), ''), '^^')) AS organization_hashdiff
    FROM vreg
),
s AS (
    SELECT * FROM sreg WHERE link_grant_request_organization_hk IS NOT NULL
        AND hub_grant_request_hk IS NOT NULL AND org_with_role_key IS NOT NULL
),
mem AS (
    SELECT link_grant_request_organization_hk AS lk, hub_grant_request_hk AS d, a_ldts, a_src,
        arg_min(load_datetime, struct_pack(t := load_datetime, o := org_with_role_key, r := record_source)) AS ldts,
        arg_min(org_with_role_key, struct_pack(t := load_datetime, o := org_with_role_key, r := record_source)) AS sec,
        arg_min(record_source, struct_pack(t := load_datetime, o := org_with_role_key, r := record_source)) AS src
    FROM s GROUP BY 1, 2, 3, 4
),
arr AS (
    SELECT d, a_ldts, a_src, t_r, src_r,
        row_number() OVER (PARTITION BY d ORDER BY a_ldts, a_src) AS k
    FROM (
        SELECT hub_grant_request_hk AS d, a_ldts, a_src, min(load_datetime) AS t_r,
            arg_min(record_source, struct_pack(t := load_datetime, r := record_source)) AS src_r
        FROM s GROUP BY 1, 2, 3
    )
),
memk AS (
    SELECT mem.*, arr.k FROM mem JOIN arr USING (d, a_ldts, a_src)
),
opens AS (
    SELECT cur.* FROM memk cur
    WHERE NOT EXISTS (SELECT 1 FROM memk p WHERE p.lk = cur.lk AND p.k = cur.k - 1)
),
closes AS (
    SELECT p.lk, p.d, p.sec, nxt.t_r, nxt.src_r,
        (SELECT max(o.ldts) FROM opens o WHERE o.lk = p.lk AND o.k <= p.k) AS start_date
    FROM memk p JOIN arr nxt ON nxt.d = p.d AND nxt.k = p.k + 1
    WHERE NOT EXISTS (SELECT 1 FROM memk c WHERE c.lk = p.lk AND c.k = p.k + 1)
)
SELECT lk AS link_grant_request_organization_hk, d AS hub_grant_request_hk, sec AS org_with_role_key,
    ldts AS start_date, TIMESTAMP '9999-12-31 23:59:59' AS end_date, ldts AS effective_from,
    src AS record_source, ldts AS load_datetime
FROM opens
UNION ALL
SELECT lk, d, sec, start_date, t_r, t_r, src_r, t_r FROM closes
