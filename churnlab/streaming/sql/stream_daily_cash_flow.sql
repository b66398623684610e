WITH dated AS (
    SELECT DISTINCT *, epoch_us(received_at) - epoch_us(booked_at) > 72 * 3600e6 AS late
    FROM bank_transactions
    WHERE booked_at IS NOT NULL
)
SELECT (booked_at AT TIME ZONE 'UTC')::DATE AS booking_day,
       count(*) FILTER (NOT late) AS transaction_count,
       coalesce(sum(amount) FILTER (txn_type = 'withdrawal' AND NOT late), 0)::DECIMAL(28, 2)
           AS total_withdrawals,
       coalesce(sum(amount) FILTER (txn_type = 'deposit' AND NOT late), 0)::DECIMAL(28, 2)
           AS total_deposits,
       count(*) FILTER (late) AS n_late
FROM dated
GROUP BY ALL
