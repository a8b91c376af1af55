WITH p AS (SELECT string_split(regexp_replace(line, '\r$', ''), ' ') AS f FROM rank_state),
r AS (SELECT CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS id,
             CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS dst,
             CASE WHEN regexp_full_match(f[3], '([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[3] AS DOUBLE) END AS rank
      FROM p WHERE len(f) = 3),
s AS (SELECT id, dst, rank FROM r WHERE id IS NOT NULL AND dst IS NOT NULL AND rank IS NOT NULL AND isfinite(rank))
SELECT id, dst, rank FROM s
