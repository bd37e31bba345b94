-- The stored edges of the editorial account.
SELECT
    record_id, user_id, subs_type,
    peer.id AS peer_id, peer.name AS peer_name, peer.url AS peer_url, peer.image_url AS image_url
FROM stored_edges
WHERE user_name = 'Редакция блогов' AND subs_type IN ('subscriber', 'subscription')
