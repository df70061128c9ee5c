SELECT msno, payment_method_id, count(payment_method_id) AS method_tx,
    count(payment_method_id) / sum(count(*)) OVER (PARTITION BY msno) AS method_share
FROM $clean_transactions
WHERE transaction_date <= DATE '2017-02-28'
GROUP BY msno, payment_method_id
QUALIFY 1 = row_number() OVER (
    PARTITION BY msno ORDER BY count(payment_method_id) DESC, payment_method_id
)
