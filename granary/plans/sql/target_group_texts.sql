SELECT target_group_id, coalesce(target_groups, '') AS target_group_text, TIMESTAMP '2026-01-01 00:00:00' AS created_at
FROM audience_labels
