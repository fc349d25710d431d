-- stored forecast per sku as date-ordered arrays, label of the earliest row
SELECT sku, count(*)::INTEGER AS forecast_period,
       list(predicted_sales ORDER BY forecast_date) AS predicted,
       list(lower_bound ORDER BY forecast_date) AS lower,
       list(upper_bound ORDER BY forecast_date) AS upper,
       arg_min(trend_direction, forecast_date) AS trend_direction,
       arg_min(generated_at, forecast_date) AS generated_at
FROM stored_forecasts GROUP BY sku
