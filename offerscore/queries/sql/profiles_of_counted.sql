-- Every user of the relation "counted" with every standard tag of the past contents.
SELECT user_id, translate(lower(tag), 'áéíóú ', 'aeiou_') AS tag, coalesce(max(ctr), 0) AS ctr
FROM $tag_rates_of_counted
WHERE tag IS NOT NULL
GROUP BY 1, 2
