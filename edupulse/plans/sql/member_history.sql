-- Type-2 history rebuilt from all days over the clean payment and tier tables.
WITH tiers AS (
    SELECT vip_id, dn, min(vip_level) AS vip_level FROM dwd_vip_level GROUP BY ALL
), daily AS (
    SELECT p.uid, p.dn, strftime(strptime(p.dt, '%Y%m%d'), '%Y-%m-%d') AS start_time,
           sum(coalesce(TRY_CAST(trim(p.paymoney) AS DECIMAL(18, 4)), 0))::DECIMAL(18, 4) AS amount,
           max(t.vip_level) AS vip_level
    FROM dwd_pcentermempaymoney p JOIN tiers t ON p.vip_id = t.vip_id AND p.dn = t.dn
    GROUP BY p.uid, p.dn, p.dt
)
SELECT uid,
       sum(amount) OVER (PARTITION BY uid, dn ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DECIMAL(18, 4) AS paymoney,
       vip_level, start_time,
       coalesce(lead(start_time) OVER (PARTITION BY uid, dn ORDER BY start_time), '9999-12-31') AS end_time,
       dn
FROM daily
