-- The three provinces with most used page views (ties by name).
SELECT province, num FROM ({province_clicks}) ORDER BY num DESC, province ASC LIMIT 3
