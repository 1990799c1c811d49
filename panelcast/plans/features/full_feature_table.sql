-- Every history day with all features, before any gap is filled.
-- uses: merged_panel, calendar_features, calendar_cycles_holidays, lag_features
-- uses: rolling_moments, rolling_order_stats, expanding_stats, seasonal_features
-- uses: trend_momentum, volatility_outliers, price_change_features, price_percentile
-- uses: competitor_features, discount_features, promotion_features, elasticity_features
-- uses: weather_encoding, weather_runs, store_daily_share, category_daily_share
-- uses: region_daily_stats, target_encoding, interaction_features
SELECT * EXCLUDE (is_test) REPLACE (
    coalesce(is_cheaper_than_competitor, 0) AS is_cheaper_than_competitor,
    coalesce(has_discount, 0) AS has_discount
)
FROM merged_panel
NATURAL LEFT JOIN calendar_features
NATURAL LEFT JOIN (
    SELECT * EXCLUDE (on_thanksgiving, on_black_friday) FROM calendar_cycles_holidays
)
NATURAL LEFT JOIN (SELECT * EXCLUDE (units_sold) FROM lag_features)
NATURAL LEFT JOIN (SELECT * EXCLUDE (units_sold) FROM rolling_moments)
NATURAL LEFT JOIN (SELECT * EXCLUDE (units_sold) FROM rolling_order_stats)
NATURAL LEFT JOIN (SELECT * EXCLUDE (units_sold) FROM expanding_stats)
NATURAL LEFT JOIN (SELECT * EXCLUDE (units_sold) FROM seasonal_features)
NATURAL LEFT JOIN (SELECT * EXCLUDE (units_sold) FROM trend_momentum)
NATURAL LEFT JOIN (SELECT * EXCLUDE (units_sold) FROM volatility_outliers)
NATURAL LEFT JOIN (SELECT * EXCLUDE (price) FROM price_change_features)
NATURAL LEFT JOIN (SELECT * EXCLUDE (price) FROM price_percentile)
NATURAL LEFT JOIN (SELECT * EXCLUDE (price, competitor_price) FROM competitor_features)
NATURAL LEFT JOIN (SELECT * EXCLUDE (discount) FROM discount_features)
NATURAL LEFT JOIN (SELECT * EXCLUDE (promotion) FROM promotion_features)
NATURAL LEFT JOIN (SELECT * EXCLUDE (units_sold, price) FROM elasticity_features)
NATURAL LEFT JOIN (SELECT * EXCLUDE (weather) FROM weather_encoding)
NATURAL LEFT JOIN (SELECT * EXCLUDE (weather, weather_run_days) FROM weather_runs)
NATURAL LEFT JOIN (SELECT * EXCLUDE (units_sold) FROM store_daily_share)
NATURAL LEFT JOIN (SELECT * EXCLUDE (units_sold, category) FROM category_daily_share)
NATURAL LEFT JOIN (SELECT * EXCLUDE (units_sold, region) FROM region_daily_stats)
NATURAL LEFT JOIN (SELECT * EXCLUDE (units_sold) FROM target_encoding)
NATURAL LEFT JOIN interaction_features
WHERE NOT is_test
