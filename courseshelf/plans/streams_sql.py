"""What each stream must end up with, as batch DuckDB SQL. Tests hold the two to each other."""

from courseshelf.plans.catalog_sql import ORDER_BY_LATEST, PARTITION_BY_WORK
from courseshelf.plans.features_sql import BUCKET_IDF, VECTORS
from courseshelf.plans.harvest_sql import ENTRY_COLUMNS, RESPONSES, TASKS
from courseshelf.plans.recommend_sql import RANK

STREAM_HARVEST_PAGES = f"WITH {RESPONSES} SELECT fetch_id, pos, {ENTRY_COLUMNS} FROM mapped WHERE verdict = 'ok'"

STREAM_FETCH_HEALTH = f"""WITH {RESPONSES}
SELECT source_name, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS responses,
       count(*) FILTER (verdict = 'ok') AS ok_pages, count(*) FILTER (status IS NULL) AS unanswered,
       count(*) FILTER (status = 429) AS throttled, count(*) FILTER (status NOT IN (200, 429)) AS other_status,
       count(*) FILTER (status = 200 AND verdict <> 'ok') AS bad_bodies, max(elapsed_ms) AS max_elapsed_ms
FROM verdicts GROUP BY ALL"""

STREAM_RUN_PROGRESS = f"""WITH {TASKS}, {RESPONSES},
states AS (
    SELECT t.*, count(fetch_id) AS answers, min(fetched_at) FILTER (verdict = 'ok') AS secured_at
    FROM tasks t LEFT JOIN verdicts v
         ON t.run_id = v.run_id AND t.source_name = v.source_name AND t.page_offset = v.page_offset
         AND t.subject IS NOT DISTINCT FROM v.subject
    GROUP BY ALL
)
SELECT run_id, count(*) AS planned_tasks, count(*) FILTER (answers > 0) AS answered_tasks,
       count(secured_at) AS secured_tasks, secured_tasks = planned_tasks AS is_complete,
       max(secured_at) AS last_secured_at
FROM states GROUP BY run_id HAVING answered_tasks > 0"""

STREAM_CATALOG_UPSERT = f"""
SELECT id, {ENTRY_COLUMNS}, count(*) OVER ({PARTITION_BY_WORK}) AS copies, min(last_updated) OVER ({PARTITION_BY_WORK}) AS first_seen
FROM courses QUALIFY row_number() OVER ({PARTITION_BY_WORK} {ORDER_BY_LATEST}) = 1"""

STREAM_FACET_VALUES = " UNION ALL ".join(
    f"""SELECT '{facet}' AS facet, {facet} AS value, count(*) AS entry_count,
               min(last_updated) AS first_seen, max(last_updated) AS last_seen
        FROM courses GROUP BY {facet}"""
    for facet in ["category", "language", "level", "source_name"]
)

STREAM_BUCKET_IDF = BUCKET_IDF

STREAM_RECOMMEND_NEW_COURSES = f"""WITH {RESPONSES},
corpus AS (
    SELECT *, true AS fitted FROM courses
    UNION ALL BY NAME
    SELECT concat_ws('/', 'record', fetch_id, pos) AS id, fetch_id, pos, {ENTRY_COLUMNS}, false AS fitted
    FROM mapped WHERE verdict = 'ok' AND source_name = 'Coursera'
), {VECTORS},
sided AS (SELECT vectors.*, fitted, fetch_id, pos, title, link FROM vectors JOIN corpus USING (id)),
pairs AS (
    SELECT a.id, a.fetch_id, a.pos, b.id AS neighbor_id, b.title, b.link, sum(a.weight * b.weight) AS score
    FROM sided a JOIN sided b USING (category, bucket) WHERE b.fitted AND NOT a.fitted
    GROUP BY ALL HAVING round(score, 9) > 0.395
)
SELECT * EXCLUDE (id), {RANK} FROM pairs QUALIFY rank <= 5"""

STREAM_DAILY_TOP_COURSES = """
SELECT (received_at AT TIME ZONE 'UTC')::DATE AS request_day, id, category, title,
       count(DISTINCT request_id) AS views,
       (rank() OVER (PARTITION BY request_day, category ORDER BY views DESC))::INT AS rank
FROM lookup_requests JOIN courses ON id = lower(course_id)
WHERE route = 'detail' AND regexp_full_match(course_id, '[0-9a-fA-F]{24}')
GROUP BY request_day, id, category, title QUALIFY rank <= 5"""
