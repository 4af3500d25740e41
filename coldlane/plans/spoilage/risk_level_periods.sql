WITH changes AS (
    SELECT container_id, latest_reading_ts AS valid_from, risk_level,
        lag(risk_level) OVER (PARTITION BY container_id ORDER BY latest_reading_ts)
            AS previous_risk_level,
        spoilage_pct AS entry_spoilage_pct
    FROM ${spoilage_at_each_moment}
    QUALIFY risk_level IS DISTINCT FROM previous_risk_level
)
SELECT container_id, valid_from,
    lead(valid_from) OVER (PARTITION BY container_id ORDER BY valid_from) AS valid_to,
    risk_level, previous_risk_level, entry_spoilage_pct
FROM changes
