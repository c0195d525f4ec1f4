WITH r AS (SELECT DISTINCT * FROM payment_requests WHERE company_id IS NOT NULL AND total_fee_amount IS NOT NULL),
q AS (SELECT company_id, quantile_cont(total_fee_amount, 0.25) AS q1, quantile_cont(total_fee_amount, 0.75) AS q3 FROM r GROUP BY 1),
f AS (SELECT company_id, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT request_id, company_id, document_type, total_fee_amount, request_created_datetime, lower_fence, upper_fence
FROM r JOIN f USING (company_id) WHERE total_fee_amount < lower_fence OR total_fee_amount > upper_fence
