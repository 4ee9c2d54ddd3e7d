SELECT row_number() OVER (ORDER BY target_groups NULLS FIRST, labels NULLS FIRST) AS new_id,
    target_groups, labels
FROM audience_labels
