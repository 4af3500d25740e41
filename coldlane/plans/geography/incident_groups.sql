-- Every spot learns of each lesser spot that it can be reached from; the least names the incident.
WITH RECURSIVE spots AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY hour, container_id) AS spot FROM ${warm_spots}
), links AS MATERIALIZED (
    SELECT a.spot, b.spot AS other
    FROM ${warm_neighbours} near
        JOIN spots a ON a.container_id = container_a AND a.hour = near.hour
        JOIN spots b ON b.container_id = container_b AND b.hour = near.hour
    UNION
    SELECT a.spot, b.spot
    FROM spots a JOIN spots b USING (container_id)
    WHERE abs(date_diff('hour', a.hour, b.hour)) <= 3
), reached (spot, origin) AS (
    SELECT spot, spot FROM links GROUP BY spot HAVING min(other) = spot
    UNION
    SELECT other, origin FROM reached JOIN links USING (spot) WHERE other > origin
)
SELECT min(hour) AS first_hour, arg_min(container_id, spot) AS first_container_id,
    max(hour) AS last_hour, count(DISTINCT container_id) AS containers, count(*) AS spots
FROM (SELECT spot, min(origin) AS incident FROM reached GROUP BY spot) JOIN spots USING (spot)
GROUP BY incident
HAVING containers >= 2
