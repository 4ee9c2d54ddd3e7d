SELECT target_group_id, count(*) AS n_rows FROM audience_labels
GROUP BY 1 HAVING count(*) > 1
