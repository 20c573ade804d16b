SELECT src_url AS src, dst_url AS dst, seen_at,
       arg_min(arrival_id, (received_at, arrival_id)) AS arrival_id, min(received_at) AS received_at
FROM link_arrivals
WHERE dst_url IS NOT NULL AND dst_url <> '' AND received_at - seen_at <= INTERVAL 48 HOUR
GROUP BY src_url, dst_url, seen_at
