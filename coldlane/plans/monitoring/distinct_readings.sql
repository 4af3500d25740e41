-- Valid readings with identical rows counted once, each with its place in its container's order.
SELECT * EXCLUDE (place), min(place) AS place FROM ${ordered_readings} GROUP BY ALL
