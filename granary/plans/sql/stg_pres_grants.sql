WITH RECURSIVE apps AS (
    SELECT DISTINCT "name", "contest", "year", "direction", "date_req", "region", "org", "inn", "ogrn", "implem_start", "implem_end", "winner", "rate", "money_req_grant", "cofunding", "total_money", "description", "goal", "tasks", "soc_signif", "pj_geo", "target_groups", "address", "web_site", "req_num", "link", "okato", "oktmo", "level",
        source_file AS record_source,
        CAST(file_time AS TIMESTAMP) AS load_datetime
    FROM grant_applications
),
prow AS (
    SELECT md5(nullif(upper(trim(CAST(req_num AS VARCHAR), ' ')), '')) AS hk, load_datetime, record_source,
        coalesce(winner, false) AS won, money_req_grant AS amount,
        "name", pj_geo, implem_start, implem_end, cofunding, total_money,
        contains(direction, 'долгосрочный проект') AS is_long_term_project, date_req, link
    FROM apps WHERE md5(nullif(upper(trim(CAST(req_num AS VARCHAR), ' ')), '')) IS NOT NULL
),
ploads AS (
    SELECT hk, load_datetime, row_number() OVER (PARTITION BY hk ORDER BY load_datetime) AS idx
    FROM (SELECT DISTINCT hk, load_datetime FROM prow)
),
pcand AS (
    SELECT p.*, l.idx FROM prow p JOIN ploads l USING (hk, load_datetime)
),
srec(hk, idx, s) AS (
    SELECT DISTINCT hk, 0, CAST(NULL AS DECIMAL(15,2)) FROM prow
    UNION ALL
    SELECT r.hk, r.idx + 1,
        arg_min(CASE WHEN c.won THEN r.s ELSE c.amount END,
            struct_pack(
                h := md5(coalesce(nullif(upper(trim(CAST(c."cofunding" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(c."date_req" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(c."implem_end" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(c."implem_start" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(c."is_long_term_project" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(c."link" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST((CASE WHEN c.won THEN r.s ELSE c.amount END) AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(c."name" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(c."pj_geo" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(c."total_money" AS VARCHAR), ' ')), ''), '^^')),
                p0 := c."name", p1 := c."pj_geo", p2 := c."implem_start", p3 := c."implem_end", p4 := (CASE WHEN c.won THEN r.s ELSE c.amount END), p5 := c."cofunding", p6 := c."total_money", p7 := c."is_long_term_project", p8 := c."date_req", p9 := c."link",
                src := c.record_source))
    FROM srec r JOIN pcand c ON c.hk = r.hk AND c.idx = r.idx + 1
    GROUP BY r.hk, r.idx
),
pval AS (
    SELECT c.*, CASE WHEN c.won THEN r.s ELSE c.amount END AS money_req_grant
    FROM pcand c JOIN srec r ON r.hk = c.hk AND r.idx = c.idx - 1
),
ppick AS (
    SELECT * FROM (
        SELECT *, md5(coalesce(nullif(upper(trim(CAST("cofunding" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("date_req" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("implem_end" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("implem_start" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("is_long_term_project" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("link" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("money_req_grant" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("name" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("pj_geo" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("total_money" AS VARCHAR), ' ')), ''), '^^')) AS hd,
            row_number() OVER (PARTITION BY hk, idx ORDER BY md5(coalesce(nullif(upper(trim(CAST("cofunding" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("date_req" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("implem_end" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("implem_start" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("is_long_term_project" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("link" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("money_req_grant" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("name" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("pj_geo" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("total_money" AS VARCHAR), ' ')), ''), '^^')),
                "name" NULLS FIRST, "pj_geo" NULLS FIRST, "implem_start" NULLS FIRST, "implem_end" NULLS FIRST, "money_req_grant" NULLS FIRST, "cofunding" NULLS FIRST, "total_money" NULLS FIRST, "is_long_term_project" NULLS FIRST, "date_req" NULLS FIRST, "link" NULLS FIRST, record_source NULLS FIRST) AS rn
        FROM pval
    ) WHERE rn = 1
),
psat AS (
    SELECT hk AS hub_grant_request_hk, hd AS grant_request_project_hashdiff,
        "name", "pj_geo", "implem_start", "implem_end", "money_req_grant", "cofunding", "total_money", "is_long_term_project", "date_req", "link", record_source, load_datetime
    FROM (SELECT *, lag(hd) OVER (PARTITION BY hk ORDER BY idx) AS prev FROM ppick)
    WHERE prev IS NULL OR prev <> hd
),
carried AS (
    SELECT hub_grant_request_hk, money_req_grant AS carried FROM (
        SELECT *, row_number() OVER (PARTITION BY hub_grant_request_hk ORDER BY load_datetime DESC) AS rn
        FROM psat WHERE load_datetime < (SELECT max(load_datetime) FROM apps)
    ) WHERE rn = 1
),
vpres AS (
    SELECT a."name", a."contest", a."year", trim(regexp_replace(replace(direction, ' — долгосрочный проект', ''), '[ \t\n\r\f\x0B]+', ' ', 'g'), ' ') AS direction, a."date_req", a."region", a."org", a."inn", a."ogrn", a."implem_start", a."implem_end", a."winner", a."rate", CASE WHEN a.winner THEN c.carried ELSE a.money_req_grant END AS money_req_grant, a."cofunding", a."total_money", a."description", a."goal", a."tasks", a."soc_signif", a."pj_geo", a."target_groups", a."address", a."web_site", a."req_num", a."link", a."okato", a."oktmo", a."level",
        a.record_source, a.load_datetime,
        contains(a.direction, 'долгосрочный проект') AS is_long_term_project,
        CASE WHEN a.winner THEN a.money_req_grant END AS money_granted
    FROM apps a LEFT JOIN carried c ON c.hub_grant_request_hk = md5(nullif(upper(trim(CAST(a.req_num AS VARCHAR), ' ')), ''))
),
stg AS (
    SELECT *, md5(nullif(upper(trim(CAST(req_num AS VARCHAR), ' ')), '')) AS hub_grant_request_hk, md5(nullif(upper(trim(CAST(inn AS VARCHAR), ' ')), '')) AS hub_organization_hk, md5(nullif(upper(trim(CAST(oktmo AS VARCHAR), ' ')), '')) AS hub_region_hk, CASE WHEN nullif(upper(trim(CAST(contest AS VARCHAR), ' ')), '') IS NULL AND nullif(upper(trim(CAST("year" AS VARCHAR), ' ')), '') IS NULL THEN NULL ELSE md5(coalesce(nullif(upper(trim(CAST(contest AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("year" AS VARCHAR), ' ')), ''), '^^')) END AS hub_contest_hk, md5(nullif(upper(trim(CAST(direction AS VARCHAR), ' ')), '')) AS hub_direction_hk, CASE WHEN nullif(upper(trim(CAST(contest AS VARCHAR), ' ')), '') IS NULL AND nullif(upper(trim(CAST("year" AS VARCHAR), ' ')), '') IS NULL AND nullif(upper(trim(CAST(direction AS VARCHAR), ' ')), '') IS NULL THEN NULL ELSE md5(coalesce(nullif(upper(trim(CAST(contest AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("year" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(direction AS VARCHAR), ' ')), ''), '^^')) END AS link_contest_direction_hk, CASE WHEN nullif(upper(trim(CAST(req_num AS VARCHAR), ' ')), '') IS NULL AND nullif(upper(trim(CAST(contest AS VARCHAR), ' ')), '') IS NULL AND nullif(upper(trim(CAST("year" AS VARCHAR), ' ')), '') IS NULL AND nullif(upper(trim(CAST(direction AS VARCHAR), ' ')), '') IS NULL THEN NULL ELSE md5(coalesce(nullif(upper(trim(CAST(req_num AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(contest AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("year" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(direction AS VARCHAR), ' ')), ''), '^^')) END AS link_grant_request_contest_direction_hk, CASE WHEN nullif(upper(trim(CAST(req_num AS VARCHAR), ' ')), '') IS NULL AND nullif(upper(trim(CAST(oktmo AS VARCHAR), ' ')), '') IS NULL THEN NULL ELSE md5(coalesce(nullif(upper(trim(CAST(req_num AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST(oktmo AS VARCHAR), ' ')), ''), '^^')) END AS link_grant_request_region_hk, md5(coalesce(nullif(upper(trim(CAST("cofunding" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("date_req" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("implem_end" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("implem_start" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("is_long_term_project" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("link" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("money_req_grant" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("name" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("pj_geo" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("total_money" AS VARCHAR), ' ')), ''), '^^')) AS grant_request_project_hashdiff, md5(coalesce(nullif(upper(trim(CAST("description" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("goal" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("soc_signif" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("target_groups" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("tasks" AS VARCHAR), ' ')), ''), '^^')) AS grant_request_large_attr_hashdiff, md5(coalesce(nullif(upper(trim(CAST("money_granted" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("rate" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("winner" AS VARCHAR), ' ')), ''), '^^')) AS grant_request_result_hashdiff, md5(coalesce(nullif(upper(trim(CAST("level" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("okato" AS VARCHAR), ' ')), ''), '^^') || '||' || coalesce(nullif(upper(trim(CAST("region" AS VARCHAR), ' ')), ''), '^^')) AS region_hashdiff
    FROM vpres
)
SELECT * FROM stg
