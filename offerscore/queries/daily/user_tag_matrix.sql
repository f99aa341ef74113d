WITH counted AS $month_events
SELECT user_id, tag, (dense_rank() OVER (ORDER BY tag) - 1)::INT AS tag_index, ctr
FROM $profiles_of_counted
