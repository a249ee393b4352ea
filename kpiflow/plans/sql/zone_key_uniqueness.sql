-- Zone keys listed more than once.
SELECT LocationID, CAST(COUNT(*) AS BIGINT) AS row_count FROM zones WHERE LocationID IS NOT NULL
GROUP BY LocationID HAVING COUNT(*) > 1
