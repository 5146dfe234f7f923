-- Each posting with its limit less the 6% markup.
SELECT *, CAST(printf('%.0f', payment_limit / 1.06e0 * 1000) AS DOUBLE) / 1000 AS asp
FROM billing_limit
