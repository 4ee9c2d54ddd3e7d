SELECT raw_direction, direction, is_long_term_project, md5(nullif(upper(trim(CAST(direction AS VARCHAR), ' ')), '')) AS hub_direction_hk, n_rows FROM (
    SELECT direction AS raw_direction, trim(regexp_replace(replace(direction, ' — долгосрочный проект', ''), '[ \t\n\r\f\x0B]+', ' ', 'g'), ' ') AS direction, contains(direction, 'долгосрочный проект') AS is_long_term_project, count(*) AS n_rows
    FROM grant_applications GROUP BY ALL
)
