-- The dated, valid transactions that are not cancellations.
SELECT * FROM $valued_transactions WHERE is_cancel IS NOT TRUE AND transaction_date IS NOT NULL
