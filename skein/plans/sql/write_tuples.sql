SELECT '(' || followee_id::VARCHAR || ',' || count(*)::VARCHAR || ')' AS line
FROM follows WHERE followee_id % 100 = 0 GROUP BY followee_id
