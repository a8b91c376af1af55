SELECT follower_id AS src, list_sort(list(followee_id)) AS nbrs FROM follows GROUP BY follower_id
