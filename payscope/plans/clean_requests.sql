SELECT DISTINCT * FROM payment_requests
