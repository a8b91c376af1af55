SELECT followers, count(*)::BIGINT AS users
FROM (SELECT followee_id, count(*)::BIGINT AS followers FROM follows GROUP BY 1) GROUP BY followers
