-- Rejected rows per reason, largest first.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, reason) AS INTEGER) AS position,
       reason, count(*) AS rejected_rows
FROM rejections GROUP BY reason
