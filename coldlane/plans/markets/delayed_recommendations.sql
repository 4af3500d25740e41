WITH exposure AS (
    SELECT * REPLACE (hours_elapsed + delay_hours AS hours_elapsed)
    FROM (SELECT *, unnest([0, 24, 72]) AS delay_hours FROM ${container_latest_state})
), cargo AS ${scored_exposure}
SELECT container_id, delay_hours, spoilage_pct, risk_level, market_id AS recommended_market_id,
    round(profit, 2) AS recommended_market_profit
FROM ${ranked_sales}
WHERE profit_rank = 1
