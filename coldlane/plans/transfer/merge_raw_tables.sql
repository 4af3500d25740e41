SELECT * EXCLUDE (is_live), count(*) FILTER (NOT is_live) OVER same_reading AS raw_copies,
    count(*) FILTER (is_live) OVER same_reading AS live_copies
FROM ${both_raw_tables}
WINDOW same_reading AS (PARTITION BY container_id, timestamp, reading_id)
QUALIFY row_number() OVER (
    same_reading ORDER BY is_live DESC, commodity_type DESC, temperature_c DESC, humidity_pct DESC,
        gps_lat DESC, gps_lon DESC, anomaly DESC
) = 1
