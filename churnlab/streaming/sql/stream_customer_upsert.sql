SELECT * FROM new_customers
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY submitted_at DESC, age DESC NULLS LAST, job DESC NULLS LAST, marital DESC NULLS LAST,
             education DESC NULLS LAST, credit_default DESC NULLS LAST, balance DESC NULLS LAST,
             transaction_count DESC NULLS LAST, total_withdrawals DESC NULLS LAST,
             total_deposits DESC NULLS LAST, has_loan DESC NULLS LAST,
             has_credit_card DESC NULLS LAST, churned DESC NULLS LAST
)
