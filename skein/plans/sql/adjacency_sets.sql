SELECT follower_id AS src, list_sort(list(DISTINCT followee_id)) AS nbrs FROM follows GROUP BY follower_id
