-- The stored edges of each tracked name, by type.
SELECT
    user_name,
    count(*) FILTER (subs_type = 'subscriber') AS subscribers,
    count(*) FILTER (subs_type = 'subscription') AS subscriptions
FROM (SELECT DISTINCT user_name FROM tracked_users WHERE user_name IS NOT NULL)
LEFT JOIN stored_edges USING (user_name)
GROUP BY user_name
