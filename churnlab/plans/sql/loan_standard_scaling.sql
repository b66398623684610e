SELECT loan_id,
       if(min(credit_score) OVER () < max(credit_score) OVER (),
          credit_score / stddev_samp(credit_score) OVER (), 0) AS credit_score,
       if(min(income) OVER () < max(income) OVER (),
          income / stddev_samp(income) OVER (), 0) AS income,
       if(min(employment_years) OVER () < max(employment_years) OVER (),
          employment_years / stddev_samp(employment_years) OVER (), 0) AS employment_years,
       if(min(debt_ratio) OVER () < max(debt_ratio) OVER (),
          debt_ratio / stddev_samp(debt_ratio) OVER (), 0) AS debt_ratio,
       if(min(loan_amount) OVER () < max(loan_amount) OVER (),
          loan_amount / stddev_samp(loan_amount) OVER (), 0) AS loan_amount,
       defaulted
FROM loans
WHERE credit_score IS NOT NULL AND income IS NOT NULL AND employment_years IS NOT NULL
  AND isfinite(debt_ratio) AND loan_amount IS NOT NULL
