-- Every candidate title for one profile under the batch formula, no limit.
-- Inputs: {export} (export CSV read by header name: username, anime_id,
-- my_score, my_status as text, plus line_order), {profile_lines} (profile CSV
-- lines: file_name, anime_id, my_score as text, plus line_order), the named
-- parameter :profile_file, and {k} and {hint}, filled in by the caller.
WITH usable AS (
  SELECT username AS user_name,
         CAST(try_cast(regexp_extract(anime_id, '^\\s*([+-]?[0-9]+)\\s*\\z', 1) AS INT) AS BIGINT) AS anime_id,
         CAST(try_cast(regexp_extract(my_score, '^\\s*([+-]?[0-9]+)\\s*\\z', 1) AS INT) AS BIGINT) AS score,
         try_cast(regexp_extract(my_status, '^\\s*([+-]?[0-9]+)\\s*\\z', 1) AS INT) AS status,
         line_order
  FROM {export}
),
ratings AS (
  SELECT user_name, anime_id, max_by(score, line_order) AS score
  FROM usable
  WHERE user_name IS NOT NULL AND user_name <> '' AND anime_id IS NOT NULL
    AND score IS NOT NULL AND status = 2
  GROUP BY user_name, anime_id
),
profile AS (
  SELECT anime_id, max_by(score, line_order) AS score
  FROM (
    SELECT CAST(try_cast(regexp_extract(anime_id, '^\\s*([+-]?[0-9]+)\\s*\\z', 1) AS INT) AS BIGINT) AS anime_id,
           CAST(try_cast(regexp_extract(my_score, '^\\s*([+-]?[0-9]+)\\s*\\z', 1) AS INT) AS BIGINT) AS score,
           line_order
    FROM {profile_lines}
    WHERE file_name = :profile_file
  )
  WHERE anime_id IS NOT NULL AND score IS NOT NULL
  GROUP BY anime_id
),
moments AS (
  SELECT {hint} r.user_name,
         sum(CAST(r.score AS DECIMAL(19, 0)) * CAST(p.score AS DECIMAL(19, 0))) AS sxy,
         sum(CAST(r.score AS DECIMAL(19, 0)) * CAST(r.score AS DECIMAL(19, 0))) AS sxx,
         sum(CAST(p.score AS DECIMAL(19, 0)) * CAST(p.score AS DECIMAL(19, 0))) AS syy
  FROM ratings AS r JOIN profile AS p ON r.anime_id = p.anime_id
  GROUP BY r.user_name
),
similarity AS (
  SELECT user_name,
         CAST(round(round(CASE WHEN sxy > 0 THEN ln(sxy / sqrt(sxx + syy)) END, 9) * 1e9, 0) AS BIGINT) AS units
  FROM moments
),
neighbours AS (
  SELECT user_name, units FROM similarity
  ORDER BY units DESC NULLS LAST, user_name ASC
  LIMIT {k}
),
weights AS (
  SELECT r.anime_id,
         CAST(n.units AS DECIMAL(20, 0)) * CAST(r.score AS DECIMAL(20, 0)) AS w
  FROM ratings AS r JOIN neighbours AS n ON r.user_name = n.user_name
)
SELECT w.anime_id,
       try_divide(CAST(sum(w.w) AS DOUBLE), CAST((SELECT sum(w) FROM weights) AS DOUBLE)) AS rating
FROM weights AS w LEFT ANTI JOIN profile AS p ON w.anime_id = p.anime_id
GROUP BY w.anime_id
ORDER BY rating DESC NULLS LAST, w.anime_id ASC
