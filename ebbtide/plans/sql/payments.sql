-- The dated transactions that are not cancellations, flagged or not.
SELECT * FROM $clean_transactions WHERE is_cancel IS NOT TRUE AND transaction_date IS NOT NULL
