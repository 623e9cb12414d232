"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a plain SQL statement over the input tables registered as
views under their table names. Tests run them with DuckDB and compare the
jobs' results with theirs. Defaults match the jobs: the first profile file or
export by name, the latest loaded day, ``k = 10,000`` and ``n = 15``.
"""

from __future__ import annotations

# Integer text: optional white space, an optional sign, ASCII digits.
_INT = r"'^\s*([+-]?[0-9]+)\s*$'"


def _int32(col: str) -> str:
    return f"CAST(TRY_CAST(regexp_extract({col}, {_INT}, 1) AS INTEGER) AS BIGINT)"


_EXPORT_LINES = f"""export_lines AS (
  SELECT line_no, username AS user_name,
         {_int32('anime_id')} AS anime_id,
         {_int32('my_score')} AS score,
         TRY_CAST(regexp_extract(my_status, {_INT}, 1) AS INTEGER) AS status
  FROM watch_list_export
)"""

_RATINGS = f"""{_EXPORT_LINES},
ratings AS (
  SELECT user_name, anime_id, arg_max(score, line_no) AS score
  FROM export_lines
  WHERE user_name IS NOT NULL AND user_name <> '' AND anime_id IS NOT NULL
    AND score IS NOT NULL AND status = 2
  GROUP BY user_name, anime_id
)"""

_PROFILES = f"""profiles AS (
  SELECT file_name, anime_id, arg_max(score, line_no) AS score
  FROM (SELECT file_name, line_no, {_int32('anime_id')} AS anime_id, {_int32('my_score')} AS score
        FROM profile_lists)
  WHERE anime_id IS NOT NULL AND score IS NOT NULL
  GROUP BY file_name, anime_id
)"""

_ONE_PROFILE = f"""{_PROFILES},
profile AS (
  SELECT anime_id, score FROM profiles
  WHERE file_name = (SELECT min(file_name) FROM profile_lists)
)"""

CLEAN_RATINGS_SQL = f"""WITH {_RATINGS}
SELECT user_name, anime_id, score FROM ratings"""

PROFILE_SCORES_SQL = f"""WITH {_PROFILES}
SELECT file_name, anime_id, score FROM profiles"""

REJECTED_LINES_SQL = f"""SELECT line_no, reason FROM (
  SELECT line_no,
    CASE WHEN username IS NULL OR username = '' THEN 'missing_user'
         WHEN {_int32('anime_id')} IS NULL THEN 'bad_anime_id'
         WHEN {_int32('my_score')} IS NULL THEN 'bad_score'
         WHEN TRY_CAST(regexp_extract(my_status, {_INT}, 1) AS INTEGER) IS NULL THEN 'bad_status'
    END AS reason
  FROM watch_list_export)
WHERE reason IS NOT NULL"""

ACCEPTED_EVENTS_SQL = f"""WITH {_EXPORT_LINES}
SELECT user_name, anime_id, score, status FROM export_lines
WHERE user_name IS NOT NULL AND user_name <> '' AND anime_id IS NOT NULL
  AND score IS NOT NULL AND status IS NOT NULL"""

LAST_SCORES_SQL = f"""WITH {_EXPORT_LINES},
kept AS (
  SELECT * FROM export_lines
  WHERE user_name IS NOT NULL AND user_name <> '' AND anime_id IS NOT NULL
    AND score IS NOT NULL AND status = 2
)
SELECT line_no, user_name, anime_id, score,
       last_value(score) OVER (PARTITION BY user_name, anime_id ORDER BY line_no
                               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_score
FROM kept"""

OVERLAP_MOMENTS_SQL = f"""WITH {_RATINGS}, {_ONE_PROFILE}
SELECT r.user_name, CAST(count(*) AS BIGINT) AS n_shared,
       CAST(sum(r.score * p.score) AS BIGINT) AS sxy,
       CAST(sum(r.score * r.score) AS BIGINT) AS sxx,
       CAST(sum(p.score * p.score) AS BIGINT) AS syy
FROM ratings r JOIN profile p USING (anime_id)
GROUP BY r.user_name"""

# Similarity expressions over sxy, sxx, syy (DuckDB gives infinities for ln(0),
# so the guards come first).
_BATCH_S = "CASE WHEN sxy > 0 THEN ln(sxy / sqrt(sxx + syy)) END"
_WAREHOUSE_S = "CASE WHEN sxy > 0 THEN ln(sxy) - 0.5 * (ln(sxx) + ln(syy)) ELSE 0.0 END"
_COSINE_S = ("CASE WHEN CAST(sxx AS DOUBLE) * syy > 0 "
             "THEN sxy / sqrt(CAST(sxx AS DOUBLE) * syy) END")


def _ranking(similarity: str, normaliser: str, limit: str, ratings_cte: str, profile_cte: str,
             profile_filter: str = "", ratings_from: str = "ratings") -> str:
    total = ("(SELECT sum(w) FROM weights)" if normaliser == "weights"
             else "(SELECT sum(units) FROM neighbours)")
    return f"""WITH {ratings_cte}, {profile_cte},
base AS (SELECT * FROM {ratings_from}{profile_filter}),
moments AS (
  SELECT r.user_name, sum(r.score * p.score) AS sxy, sum(r.score * r.score) AS sxx,
         sum(p.score * p.score) AS syy
  FROM base r JOIN profile p USING (anime_id) GROUP BY r.user_name
),
similarity AS (
  SELECT user_name, CAST(round(round({similarity}, 9) * 1e9) AS BIGINT) AS units FROM moments
),
neighbours AS (
  SELECT user_name, units FROM similarity ORDER BY units DESC NULLS LAST, user_name LIMIT 10000
),
weights AS (
  SELECT r.anime_id, CAST(n.units AS HUGEINT) * r.score AS w
  FROM base r JOIN neighbours n USING (user_name)
),
totals AS (SELECT {total} AS d)
SELECT anime_id,
       CASE WHEN (SELECT d FROM totals) <> 0
            THEN CAST(sum(w) AS DOUBLE) / CAST((SELECT d FROM totals) AS DOUBLE) END AS rating
FROM weights
WHERE anime_id NOT IN (SELECT anime_id FROM profile)
GROUP BY anime_id
ORDER BY rating DESC NULLS LAST, anime_id
{limit}"""


RECOMMEND_BATCH_SQL = _ranking(_BATCH_S, "weights", "LIMIT 15", _RATINGS, _ONE_PROFILE)
RANK_BATCH_SQL = _ranking(_BATCH_S, "weights", "", _RATINGS, _ONE_PROFILE)
RANK_COSINE_SQL = _ranking(_COSINE_S, "similarity", "", _RATINGS, _ONE_PROFILE)

_EXISTING_USER = """target AS (
  SELECT user_name FROM ratings GROUP BY user_name ORDER BY count(*) DESC, user_name LIMIT 1
),
profile AS (SELECT anime_id, score FROM ratings WHERE user_name = (SELECT user_name FROM target))"""
RECOMMEND_EXISTING_USER_SQL = _ranking(
    _BATCH_S, "weights", "LIMIT 15", _RATINGS, _EXISTING_USER,
    profile_filter=" WHERE user_name <> (SELECT user_name FROM target)")

NEAREST_USERS_BATCH_SQL = f"""WITH {_RATINGS}, {_ONE_PROFILE},
moments AS (
  SELECT r.user_name, sum(r.score * p.score) AS sxy, sum(r.score * r.score) AS sxx,
         sum(p.score * p.score) AS syy
  FROM ratings r JOIN profile p USING (anime_id) GROUP BY r.user_name
)
SELECT user_name, round({_BATCH_S}, 9) AS similarity FROM moments
ORDER BY similarity DESC NULLS LAST, user_name LIMIT 10000"""

RECOMMEND_BATCH_ALL_PROFILES_SQL = f"""WITH {_RATINGS}, {_PROFILES},
moments AS (
  SELECT p.file_name, r.user_name, sum(r.score * p.score) AS sxy, sum(r.score * r.score) AS sxx,
         sum(p.score * p.score) AS syy
  FROM ratings r JOIN profiles p USING (anime_id) GROUP BY p.file_name, r.user_name
),
similarity AS (
  SELECT file_name, user_name, CAST(round(round({_BATCH_S}, 9) * 1e9) AS BIGINT) AS units FROM moments
),
neighbours AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY units DESC NULLS LAST, user_name) AS r
    FROM similarity) WHERE r <= 10000
),
weights AS (
  SELECT n.file_name, r.anime_id, CAST(n.units AS HUGEINT) * r.score AS w
  FROM ratings r JOIN neighbours n USING (user_name)
),
totals AS (SELECT file_name, sum(w) AS d FROM weights GROUP BY file_name),
scored AS (
  SELECT w.file_name, w.anime_id,
         CASE WHEN t.d <> 0 THEN CAST(sum(w.w) AS DOUBLE) / CAST(t.d AS DOUBLE) END AS rating
  FROM weights w JOIN totals t USING (file_name)
  WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.file_name = w.file_name AND p.anime_id = w.anime_id)
  GROUP BY w.file_name, w.anime_id, t.d
)
SELECT file_name, CAST(rank AS INTEGER) AS rank, anime_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY rating DESC NULLS LAST, anime_id) AS rank
  FROM scored) WHERE rank <= 15"""

_DAY_BATCH = """batch AS (
  SELECT user_name, anime_id, max(CAST(score AS BIGINT)) AS score FROM daily_scores
  WHERE dt = (SELECT max(dt) FROM daily_scores) AND status = 2
    AND user_name IS NOT NULL AND anime_id IS NOT NULL AND score IS NOT NULL
  GROUP BY user_name, anime_id
)"""

DAY_COMPLETED_SCORES_SQL = f"""WITH {_DAY_BATCH}
SELECT user_name, anime_id, score FROM batch"""

MERGE_UPDATE_SQL = f"""WITH {_DAY_BATCH}
SELECT s.user_name, s.anime_id, coalesce(b.score, s.score) AS score
FROM stored_ratings s LEFT JOIN batch b ON s.user_name = b.user_name AND s.anime_id = b.anime_id"""


def _upsert(batch_cte: str) -> str:
    return f"""WITH {batch_cte}
SELECT s.user_name, s.anime_id, coalesce(b.score, s.score) AS score
FROM stored_ratings s LEFT JOIN batch b ON s.user_name = b.user_name AND s.anime_id = b.anime_id
UNION ALL
SELECT b.user_name, b.anime_id, b.score FROM batch b
WHERE NOT EXISTS (SELECT 1 FROM stored_ratings s
                  WHERE s.user_name = b.user_name AND s.anime_id = b.anime_id)"""


MERGE_UPSERT_SQL = _upsert(_DAY_BATCH)
BACKFILL_RATINGS_SQL = _upsert("""per_day AS (
  SELECT user_name, anime_id, dt, max(CAST(score AS BIGINT)) AS score FROM daily_scores
  WHERE status = 2 AND user_name IS NOT NULL AND anime_id IS NOT NULL AND score IS NOT NULL
  GROUP BY user_name, anime_id, dt
),
batch AS (SELECT user_name, anime_id, arg_max(score, dt) AS score FROM per_day GROUP BY user_name, anime_id)""")

COMPACTED_LINES_SQL = """SELECT line FROM landing_lines
WHERE path LIKE '/data/landing/title-events/' ||
      (SELECT max(split_part(path, '/', 5)) FROM landing_lines) || '/title-events%'"""

LANDED_LINES_SQL = """SELECT topic, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS dt, value
FROM topic_records WHERE topic = 'title-events'"""

_SIMILARITIES = """norms AS (SELECT anime_id, sum(score::DOUBLE * score) AS xx FROM ratings GROUP BY anime_id),
pairs AS (
  SELECT a.anime_id, b.anime_id AS similar_id, sum(a.score::DOUBLE * b.score) AS xy, count(*) AS n_common
  FROM ratings a JOIN ratings b ON a.user_name = b.user_name AND a.anime_id <> b.anime_id
  GROUP BY a.anime_id, b.anime_id
),
scored AS (
  SELECT p.anime_id, similar_id, round(xy / (sqrt(n.xx) * sqrt(m.xx)), 9) AS similarity, n_common
  FROM pairs p JOIN norms n ON n.anime_id = p.anime_id JOIN norms m ON m.anime_id = similar_id
  WHERE n.xx > 0 AND m.xx > 0
)"""

SIMILAR_TITLES_SQL = f"""WITH {_RATINGS}, {_SIMILARITIES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY anime_id ORDER BY similarity DESC, similar_id) AS rank
  FROM scored WHERE similarity > 0
)
SELECT anime_id, rank, similar_id, similarity, n_common FROM ranked WHERE rank <= 15"""

EXPLAINED_SUGGESTIONS_SQL = f"""WITH suggested AS ({RECOMMEND_BATCH_ALL_PROFILES_SQL}),
{_RATINGS}, {_PROFILES}, {_SIMILARITIES},
reasons AS (
  SELECT s.file_name, s.anime_id, p.anime_id AS because_id, c.similarity, p.score AS my_score,
         row_number() OVER (PARTITION BY s.file_name, s.anime_id ORDER BY c.similarity DESC, p.anime_id) AS reason_no
  FROM suggested s JOIN profiles p ON p.file_name = s.file_name
  JOIN scored c ON c.anime_id = s.anime_id AND c.similar_id = p.anime_id
  WHERE c.similarity > 0
)
SELECT file_name, anime_id, reason_no, because_id, similarity, my_score FROM reasons WHERE reason_no <= 3"""

WATCHED_NEXT_SQL = f"""WITH {_EXPORT_LINES},
latest AS (
  SELECT e.user_name, e.anime_id, arg_max(coalesce(w.my_finish_date, ''), e.line_no) AS day
  FROM export_lines e JOIN watch_list_export w USING (line_no)
  WHERE e.user_name <> '' AND e.anime_id IS NOT NULL AND e.score IS NOT NULL AND e.status = 2
  GROUP BY e.user_name, e.anime_id
),
finished AS (
  SELECT user_name, anime_id, TRY_CAST(day AS DATE) AS day FROM latest
  WHERE regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND day >= '0001' AND TRY_CAST(day AS DATE) IS NOT NULL
),
days AS (
  SELECT user_name, day, lead(day) OVER (PARTITION BY user_name ORDER BY day) AS next_day
  FROM (SELECT DISTINCT user_name, day FROM finished)
),
before AS (SELECT f.user_name, f.anime_id, d.next_day FROM finished f JOIN days d USING (user_name, day) WHERE d.next_day IS NOT NULL),
followed AS (SELECT anime_id, count(*) AS n_followed FROM before GROUP BY anime_id),
counts AS (
  SELECT b.anime_id, f.anime_id AS next_id, count(*) AS n_users
  FROM before b JOIN finished f ON f.user_name = b.user_name AND f.day = b.next_day GROUP BY b.anime_id, f.anime_id
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY anime_id ORDER BY n_users DESC, next_id) AS rank FROM counts)
SELECT anime_id, rank, next_id, n_users, n_users / n_followed AS share FROM ranked JOIN followed USING (anime_id) WHERE rank <= 15"""
