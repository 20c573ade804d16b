WITH rows AS (SELECT src_url AS src, dst_url AS dst FROM crawl_links WHERE dst_url IS NOT NULL AND dst_url <> ''),
e AS (SELECT DISTINCT src, dst FROM rows),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
outd AS (SELECT src AS id, count(*) AS n FROM e GROUP BY src),
ind AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY dst)
SELECT
  (SELECT count(*) FROM v)::BIGINT AS num_vertices,
  (SELECT count(*) FROM rows)::BIGINT AS num_edge_rows,
  (SELECT count(*) FROM e)::BIGINT AS num_distinct_edges,
  (SELECT count(*) FROM v WHERE id NOT IN (SELECT id FROM outd))::BIGINT AS num_dead_ends,
  (SELECT count(*) FROM v WHERE id NOT IN (SELECT id FROM ind))::BIGINT AS num_no_inlinks,
  (SELECT count(*) FROM e WHERE src = dst)::BIGINT AS num_self_loops,
  (SELECT coalesce(max(n), 0) FROM outd)::BIGINT AS max_out_degree,
  (SELECT coalesce(max(n), 0) FROM ind)::BIGINT AS max_in_degree,
  (SELECT count(*) FROM crawl_links WHERE dst_url IS NULL OR dst_url = '')::BIGINT AS skipped_rows
