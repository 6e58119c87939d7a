-- uses: delivery_kpis, segment_summary, summary_statistics
-- uses: market_summary, shipping_summary, monthly_trend
SELECT 'delivery_kpis' AS panel, 'all' AS item, *
FROM (SELECT COLUMNS(*)::DOUBLE FROM delivery_kpis)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'segment_summary', *
FROM (SELECT customer_segment, COLUMNS(* EXCLUDE (customer_segment))::DOUBLE FROM segment_summary)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (customer_segment))))
UNION ALL
SELECT 'summary_statistics', *
FROM (SELECT measure, COLUMNS(* EXCLUDE (measure))::DOUBLE FROM summary_statistics)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (measure))))
UNION ALL
SELECT 'market_summary', *
FROM (SELECT market, COLUMNS(* EXCLUDE (market))::DOUBLE FROM market_summary)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (market))))
UNION ALL
SELECT 'shipping_summary', *
FROM (SELECT shipping_mode, COLUMNS(* EXCLUDE (shipping_mode))::DOUBLE FROM shipping_summary)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (shipping_mode))))
UNION ALL
SELECT 'monthly_trend', *
FROM (SELECT month, COLUMNS(* EXCLUDE (month))::DOUBLE FROM monthly_trend)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (month))))
