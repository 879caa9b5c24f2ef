-- Per day, the three questions with most wrong answers (ties: questionid, dn).
SELECT questionid, errcount, rightcount, rate, dt, dn
FROM (
    SELECT *, row_number() OVER (PARTITION BY dt ORDER BY errcount DESC, questionid, dn) AS rn
    FROM ({question_error_rate})
)
WHERE rn <= 3
