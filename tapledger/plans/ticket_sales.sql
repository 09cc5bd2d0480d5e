WITH t AS (SELECT unnest(tickets, recursive := true) FROM online_orders)
SELECT ticket_type_id, min(ticket_type) AS ticket_type, count(*) AS ticket_count, sum(price)::BIGINT AS revenue
FROM t GROUP BY 1
