-- Each account's three unfollowed accounts that the most of its subscriptions follow.
WITH follows AS (
    SELECT DISTINCT
        CASE subs_type WHEN 'subscriber' THEN peer.id ELSE TRY_CAST(user_id AS BIGINT) END AS src,
        CASE subs_type WHEN 'subscriber' THEN TRY_CAST(user_id AS BIGINT) ELSE peer.id END AS dst
    FROM stored_edges
    WHERE subs_type IN ('subscriber', 'subscription')
      AND regexp_full_match(user_id, '[0-9]{1,18}')
      AND peer.id <> TRY_CAST(user_id AS BIGINT)
),
candidates AS (
    SELECT a.src, b.dst, count(*) AS paths
    FROM follows a
    JOIN follows b ON a.dst = b.src AND a.src <> b.dst
    GROUP BY a.src, b.dst
)
SELECT
    src AS account_id,
    CAST(row_number() OVER (PARTITION BY src ORDER BY paths DESC, dst) AS INT) AS place,
    dst AS suggested_id,
    paths
FROM candidates
ANTI JOIN follows USING (src, dst)
QUALIFY place <= 3
