WITH identities AS (
    SELECT timestamp, container_id, reading_id, count(*) FILTER (NOT is_live) AS raw,
        count(*) FILTER (is_live) AS live,
        count(DISTINCT (commodity_type, temperature_c, humidity_pct, gps_lat, gps_lon, anomaly))
            AS versions
    FROM ${both_raw_tables}
    GROUP BY ALL
)
SELECT timestamp::DATE AS reading_date, count(*) FILTER (raw * live > 0) AS in_both,
    count(*) FILTER (live = 0) AS only_raw, count(*) FILTER (raw = 0) AS only_live,
    count(*) FILTER (raw * live > 0 AND versions > 1) AS conflicting,
    sum(greatest(raw - 1, 0))::BIGINT AS raw_repeats,
    sum(greatest(live - 1, 0))::BIGINT AS live_repeats
FROM identities
GROUP BY ALL
