WITH users AS (
    SELECT userid, max(max(transactiontime::DATE)) OVER () - max(transactiontime::DATE) AS recency_days,
           count(*) AS frequency, sum(amount) AS monetary
    FROM stored_transactions GROUP BY userid
), scored AS (
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
           (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
           (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
    FROM users
)
SELECT *, concat(r_score, f_score, m_score) AS segment FROM scored
