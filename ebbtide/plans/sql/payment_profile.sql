SELECT count(*) AS row_count,
    count(*) FILTER (t_paid = 0) AS zero_rows,
    count(*) FILTER (t_paid < 0) AS negative_rows,
    count(*) FILTER (t_paid <> t_price) AS off_list_rows,
    zero_rows / nullif(count(*), 0) AS zero_share,
    negative_rows / nullif(count(*), 0) AS negative_share,
    off_list_rows / nullif(count(*), 0) AS off_list_share,
    min(t_price) AS min_price,
    max(t_price) AS max_price
FROM $parsed_transactions
