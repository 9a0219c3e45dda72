struct(
    created_date AS time,
    count_if(NOT is_notification) AS actions,
    count_if(is_transaction) AS transactions,
    count_if(is_notification) AS notifications
)
