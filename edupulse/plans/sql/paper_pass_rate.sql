-- Failed (0..60) and passed (> 60) answers per paper view, site and day; exact half-up rate.
SELECT * FROM (
    SELECT paperviewid, paperviewname, count_if(score >= 0 AND score <= 60) AS unpasscount,
           count_if(score > 60) AS passcount,
           (((200 * count_if(score > 60) + count_if(score >= 0)) // (2 * count_if(score >= 0))) / 100)::DECIMAL(4, 2) AS rate,
           dt, dn
    FROM detail GROUP BY paperviewid, paperviewname, dt, dn
) WHERE unpasscount > 0 AND passcount > 0
