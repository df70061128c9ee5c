SELECT msno, transaction_date, membership_expire_date, monthly_value FROM $valued_transactions
