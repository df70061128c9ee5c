-- Every value of the three staging tables in long form.
SELECT 'raw_members' AS table_name, column_name, cell
FROM raw_members UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    msno, city, bd, gender, registered_via, registration_init_time))
UNION ALL
SELECT 'raw_transactions', column_name, cell
FROM raw_transactions UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    msno, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
    is_auto_renew, transaction_date, membership_expire_date, is_cancel))
UNION ALL
SELECT 'raw_train', column_name, cell
FROM raw_train UNPIVOT INCLUDE NULLS (cell FOR column_name IN (msno, is_churn))
