-- The pairs of accounts with at least three common followers.
WITH follows AS (
    SELECT DISTINCT
        CASE subs_type WHEN 'subscriber' THEN peer.id ELSE TRY_CAST(user_id AS BIGINT) END AS src,
        CASE subs_type WHEN 'subscriber' THEN TRY_CAST(user_id AS BIGINT) ELSE peer.id END AS dst
    FROM stored_edges
    WHERE subs_type IN ('subscriber', 'subscription')
      AND regexp_full_match(user_id, '[0-9]{1,18}')
      AND peer.id <> TRY_CAST(user_id AS BIGINT)
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY dst) AS audience FROM follows
)
SELECT
    a.dst AS account_a,
    b.dst AS account_b,
    count(*) AS shared,
    count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM sized a
JOIN sized b ON a.src = b.src AND a.dst < b.dst
GROUP BY a.dst, b.dst, a.audience, b.audience
HAVING count(*) >= 3
