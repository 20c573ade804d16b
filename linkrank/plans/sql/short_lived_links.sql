WITH c AS (
  SELECT src_url AS src, dst_url AS dst, changed_at, lower(regexp_replace(op, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g')) AS op
  FROM link_changes WHERE dst_url IS NOT NULL AND dst_url <> '' AND received_at - changed_at <= INTERVAL 48 HOUR
),
a AS (
  SELECT src_url AS src, dst_url AS dst, seen_at AS appeared_at FROM link_arrivals
  WHERE dst_url IS NOT NULL AND dst_url <> '' AND received_at - seen_at <= INTERVAL 48 HOUR
  UNION SELECT src, dst, changed_at FROM c WHERE op = 'add'
)
SELECT a.src, a.dst, a.appeared_at, min(c.changed_at) AS removed_at
FROM a JOIN c ON a.src = c.src AND a.dst = c.dst AND c.op = 'remove'
  AND c.changed_at > a.appeared_at AND c.changed_at <= a.appeared_at + INTERVAL 24 HOUR
GROUP BY ALL
