WITH days AS (
    SELECT DISTINCT account_id, (booked_at AT TIME ZONE 'UTC')::DATE AS silent_after
    FROM bank_transactions
    WHERE account_id IS NOT NULL AND silent_after <= DATE '2024-05-31'
), pauses AS (
    SELECT *, lead(silent_after) OVER (PARTITION BY account_id ORDER BY silent_after) AS resumed_on
    FROM days
)
SELECT *, (coalesce(resumed_on, DATE '2024-05-31') - silent_after)::INT AS days_silent
FROM pauses
WHERE silent_after < coalesce(resumed_on, DATE '2024-05-31') - INTERVAL 3 MONTH
