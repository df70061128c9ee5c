SELECT msno, last_plan_days, last_paid, last_auto_renew, last_is_cancel, last_payment_method,
    days_to_expiry
FROM $customer_features
