-- Registrations per platform in 60-second windows starting every 6 seconds since the epoch, by arrival time.
WITH regs AS ({parse_registrations}),
placed AS (
    SELECT app_name, epoch(arrival_ts) AS t, (floor(epoch(arrival_ts) / 6) * 6)::BIGINT - 6 * k AS start
    FROM regs, range(10) AS r(k)
)
SELECT to_timestamp(start)::TIMESTAMP AS window_start, to_timestamp(start + 60)::TIMESTAMP AS window_end, app_name,
       count(*)::BIGINT AS num
FROM placed
WHERE start <= t AND t < start + 60
GROUP BY start, app_name
