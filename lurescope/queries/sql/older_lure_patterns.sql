SELECT * FROM lure_patterns WHERE group_name IN (SELECT group_name FROM lure_groups WHERE trigger_rank IS NULL)
