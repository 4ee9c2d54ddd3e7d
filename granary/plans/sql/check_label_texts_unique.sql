SELECT coalesce(target_groups, '') AS target_groups, count(DISTINCT target_group_id) AS n_ids
FROM audience_labels GROUP BY 1 HAVING count(DISTINCT target_group_id) > 1
