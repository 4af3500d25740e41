WITH cargo AS (
    SELECT *, latest_reading_ts::DATE AS as_of_date
    FROM ${spoilage_at_each_moment}
    WHERE next_ts::DATE IS DISTINCT FROM latest_reading_ts::DATE
)
SELECT container_id, as_of_date, commodity_type, spoilage_pct, risk_level,
    market_id AS recommended_market_id, round(profit, 2) AS recommended_market_profit,
    round(round(profit, 2)
        - lag(round(profit, 2)) OVER (PARTITION BY container_id ORDER BY as_of_date), 2)
        AS profit_change
FROM ${ranked_sales}
WHERE profit_rank = 1
