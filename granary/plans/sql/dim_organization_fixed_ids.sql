SELECT h.hub_organization_hk, h.inn, s.ogrn, s.company_name, s.region, s.city_or_settlement_type, s.city_or_settlement, s.street, s.house
FROM (WITH RECURSIVE apps AS (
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
)
SELECT hub_organization_hk, inn, record_source, load_datetime FROM (
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hub_organization_hk ORDER BY load_datetime, inn NULLS FIRST, record_source NULLS FIRST) AS rn
    FROM (SELECT * FROM sreg WHERE hub_organization_hk IS NOT NULL)
) WHERE rn = 1
)) h
LEFT JOIN (SELECT hub_organization_hk, ogrn, company_name, region, city_or_settlement_type, city_or_settlement, street, house FROM (
    SELECT *, row_number() OVER (PARTITION BY hub_organization_hk ORDER BY load_datetime DESC) AS rn FROM (WITH RECURSIVE apps AS (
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
)
SELECT hub_organization_hk, organization_hashdiff, "ogrn", "company_name", "region", "city_or_settlement_type", "city_or_settlement", "street", "house", record_source, load_datetime FROM (
    SELECT *, lag(organization_hashdiff) OVER (PARTITION BY hub_organization_hk ORDER BY load_datetime) AS prev FROM (
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hub_organization_hk, load_datetime ORDER BY organization_hashdiff, "ogrn" NULLS FIRST, "company_name" NULLS FIRST, "region" NULLS FIRST, "city_or_settlement_type" NULLS FIRST, "city_or_settlement" NULLS FIRST, "street" NULLS FIRST, "house" NULLS FIRST, record_source NULLS FIRST) AS rn
    FROM (SELECT * FROM sreg WHERE hub_organization_hk IS NOT NULL)
) WHERE rn = 1
    )
) WHERE prev IS NULL OR prev <> organization_hashdiff)
) WHERE rn = 1) s USING (hub_organization_hk)
