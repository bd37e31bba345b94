-- Followers, followed accounts and mutual follows per account.
WITH follows AS (
    SELECT DISTINCT
        CASE subs_type WHEN 'subscriber' THEN peer.id ELSE TRY_CAST(user_id AS BIGINT) END AS src,
        CASE subs_type WHEN 'subscriber' THEN TRY_CAST(user_id AS BIGINT) ELSE peer.id END AS dst
    FROM stored_edges
    WHERE subs_type IN ('subscriber', 'subscription')
      AND regexp_full_match(user_id, '[0-9]{1,18}')
      AND peer.id <> TRY_CAST(user_id AS BIGINT)
),
counts AS (
    SELECT
        id AS account_id,
        (SELECT count(*) FROM follows WHERE dst = id) AS followers,
        (SELECT count(*) FROM follows WHERE src = id) AS followed,
        (SELECT count(*) FROM follows a JOIN follows b ON a.src = b.dst AND a.dst = b.src
         WHERE a.src = id) AS mutual
    FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows)
)
SELECT *, mutual / nullif(followed, 0) AS reciprocity FROM counts
