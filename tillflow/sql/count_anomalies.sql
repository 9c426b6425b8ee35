SELECT d AS date, c AS count, round(m, 2) AS mean, round(s, 2) AS std, round(z, 2) AS z_score,
       CASE WHEN z > 0 THEN 'spike' ELSE 'drop' END AS direction,
       CASE WHEN abs(z) > 3 THEN 'CRITICAL' ELSE 'WARNING' END AS severity
FROM (
    SELECT d, c, m, s, (c - m) / s AS z, pos
    FROM (
        SELECT d, c,
               row_number() OVER (ORDER BY d) AS pos,
               AVG(c) OVER w AS m,
               STDDEV_POP(c) OVER w AS s
        FROM (
            SELECT CAST(transaction_timestamp AS DATE) AS d, COUNT(*) AS c
            FROM fact
            WHERE CAST(transaction_timestamp AS DATE)
                  >= CAST((SELECT max(kafka_timestamp) FROM msg) AS DATE) - INTERVAL 40 DAY
            GROUP BY 1
        )
        WINDOW w AS (ORDER BY d ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    )
    WHERE pos > 30 AND s > 0
)
WHERE abs(z) > 2.0
ORDER BY d
