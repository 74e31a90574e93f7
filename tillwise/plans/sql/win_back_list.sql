-- uses: customer_features, strategy_report, dashboard_kpis
SELECT customer_id, segment, segment_name,
    row_number() OVER (PARTITION BY segment ORDER BY round(monetary_total, 8) DESC, customer_id)::INT
        AS list_position,
    recency_days, monetary_total, avg_order_value, favourite_category, short_action
FROM customer_features JOIN segment_labels USING (customer_id) JOIN strategy_report USING (segment)
WHERE frequency > 0
    AND (segment_name LIKE '%At-Risk%' OR segment_name = (SELECT at_risk_segment FROM dashboard_kpis))
QUALIFY list_position <= 100
