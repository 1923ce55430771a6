SELECT view_id, id, count(*) AS copies FROM view_rows WHERE in_view AND passes GROUP BY ALL
