SELECT change_id, min(follower_id) AS follower_id, min(followee_id) AS followee_id, min(op) AS op,
       min(changed_at) AS changed_at, min(arrived_at) AS arrived_at
FROM follow_changes GROUP BY change_id
