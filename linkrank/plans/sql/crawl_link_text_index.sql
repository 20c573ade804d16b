WITH w AS (
  SELECT DISTINCT lower(unnest(regexp_extract_all(anchor_text, '[\p{L}\p{M}\p{Nd}]+'))) AS word, dst_url AS id, src_url
  FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''
)
SELECT word, id, count(*) AS sources, any_value(r.rank) AS rank FROM w JOIN {crawl_pagerank} r USING (id) GROUP BY word, id
