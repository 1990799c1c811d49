SELECT DISTINCT store_id, strptime(header, 'd_%Y_%m_%d')::DATE AS date, weather
FROM weather_wide UNPIVOT INCLUDE NULLS (weather FOR header IN (COLUMNS('^d_')))
