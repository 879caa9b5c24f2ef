-- The three highest payers per day, site and member level (nulls last, then uid).
SELECT uid, memberlevel, register, appregurl, regsourcename, adname, sitename, vip_level, paymoney,
       rownum::INTEGER AS rownum, dt, dn
FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, dn, memberlevel ORDER BY paymoney DESC NULLS LAST, uid) AS rownum
    FROM wide
)
WHERE rownum <= 3
