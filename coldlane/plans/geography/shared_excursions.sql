SELECT container_a, container_b, count(*) AS shared_hours, min(hour) AS first_hour,
    max(hour) AS last_hour
FROM ${warm_neighbours}
WHERE container_a < container_b
GROUP BY ALL
HAVING shared_hours >= 3
