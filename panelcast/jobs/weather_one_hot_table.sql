-- uses: merged_panel
WITH vocabulary AS (
    SELECT coalesce(list_sort(list(DISTINCT weather)), []) AS texts
    FROM merged_panel
    WHERE NOT is_test AND weather <> ''
)
SELECT
    store_id,
    product_id,
    date,
    weather,
    [(text IS NOT DISTINCT FROM weather)::INTEGER FOR text IN texts] AS indicators,
    coalesce(weather <> '' AND NOT list_contains(texts, weather), false) AS is_unseen
FROM merged_panel, vocabulary
