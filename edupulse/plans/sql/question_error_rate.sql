-- Wrong and right answers per question, site and day; exact half-up error rate.
SELECT * FROM (
    SELECT questionid, count_if(user_question_answer = 0) AS errcount, count_if(user_question_answer = 1) AS rightcount,
           (((200 * count_if(user_question_answer = 0) + count_if(user_question_answer IN (0, 1)))
             // (2 * count_if(user_question_answer IN (0, 1)))) / 100)::DECIMAL(4, 2) AS rate,
           dt, dn
    FROM detail GROUP BY questionid, dt, dn
) WHERE errcount > 0 AND rightcount > 0
