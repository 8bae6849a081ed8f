"""The catalog queries restated in DuckDB SQL over the input tables. Tests hold the two to each other."""

from courseshelf.plans.harvest_sql import (
    BARE_LINKS,
    ENTRY_COLUMNS,
    HARVESTED,
    SUBJECT_LABEL,
)

PARTITION_BY_WORK = f"PARTITION BY link, category, CASE WHEN link IS NULL OR link IN {BARE_LINKS} THEN id END"
ORDER_BY_LATEST = "ORDER BY last_updated DESC NULLS LAST, id DESC"

CATALOG_DUMP_AND_LOAD = f"SELECT id, {ENTRY_COLUMNS} FROM courses"

UPSERT_CATALOG = f"""WITH {HARVESTED},
sightings AS (
    SELECT {ENTRY_COLUMNS} FROM harvested WHERE link NOT IN {BARE_LINKS}
    QUALIFY row_number() OVER (PARTITION BY link, category ORDER BY last_updated DESC, run_id DESC,
                               page_offset DESC, pos DESC, subject DESC) = 1
),
targets AS (SELECT * FROM courses QUALIFY row_number() OVER (PARTITION BY link, category {ORDER_BY_LATEST}) = 1),
written AS (
    SELECT t.id AS stored_id,
           CASE WHEN t.id IS NULL THEN 'inserted'
                WHEN [s.title, s.description, s.language, s.level, s.source_name] IS DISTINCT FROM
                     [t.title, t.description, t.language, t.level, t.source_name] THEN 'updated'
                ELSE 'refreshed' END AS action,
           s.*
    FROM sightings s LEFT JOIN targets t ON s.link = t.link AND s.category IS NOT DISTINCT FROM t.category
    WHERE t.last_updated IS NULL OR s.last_updated > t.last_updated
)
SELECT * FROM written
UNION ALL
SELECT id, 'kept', {ENTRY_COLUMNS} FROM courses ANTI JOIN written ON id = stored_id"""

COMPACT_CATALOG = f"""
SELECT id, first_value(id) OVER ({PARTITION_BY_WORK} {ORDER_BY_LATEST}) AS kept_id, id = kept_id AS is_kept,
       count(*) OVER ({PARTITION_BY_WORK}) AS copies
FROM courses"""

RETIRE_WITHDRAWN_WORKS = f"""WITH {HARVESTED},
complete AS (
    SELECT source_name, {SUBJECT_LABEL} AS category, started_at
    FROM outcomes JOIN harvest_runs USING (run_id) GROUP BY run_id, started_at, source_name, subject
    HAVING count(*) = count(*) FILTER (verdict = 'ok')
       AND count(*) FILTER (source_name = 'OpenLibrary' AND page_offset = 900 AND record_count >= 100) = 0
),
seen AS (SELECT link, max(last_updated) AS last_seen_at FROM harvested WHERE link NOT IN {BARE_LINKS} GROUP BY link)
SELECT id, CASE WHEN link IS NULL OR link IN {BARE_LINKS} THEN 'unchecked'
                WHEN last_seen_at IS NOT NULL THEN 'listed'
                WHEN EXISTS (FROM complete l WHERE l.source_name = c.source_name
                             AND (l.source_name = 'Coursera' OR l.category = c.category)
                             AND (c.last_updated IS NULL OR c.last_updated < l.started_at)) THEN 'retired'
                ELSE 'unchecked' END AS action,
       last_seen_at
FROM courses c LEFT JOIN seen USING (link)"""

COURSE_HISTORY = f"""WITH
marked AS (
    SELECT *, [title, description, language, level] AS content,
           content IS DISTINCT FROM lag(content) OVER (PARTITION BY link, category ORDER BY last_updated, id)
               AS starts
    FROM courses WHERE last_updated IS NOT NULL AND link NOT IN {BARE_LINKS}
),
numbered AS (
    SELECT *, (count_if(starts) OVER (PARTITION BY link, category ORDER BY last_updated, id))::INT AS version
    FROM marked
)
SELECT link, category, version, title, description, language, level, min(last_updated) AS valid_from,
       lead(min(last_updated)) OVER (PARTITION BY link, category ORDER BY version) AS valid_to,
       count(*) AS sightings
FROM numbered GROUP BY link, category, version, title, description, language, level"""

CATALOG_COMPLETENESS = f"""WITH gaps AS (
    SELECT *, title IS NULL OR title IN ('', 'Unknown Title') AS untitled,
           description IS NULL OR description IN ('', 'No description available') AS undescribed
    FROM courses
)
SELECT source_name, category, count(*) AS entry_count, count(*) FILTER (untitled) AS no_title,
       count(*) FILTER (undescribed) AS no_description, count(*) FILTER (untitled AND undescribed) AS no_text,
       count(*) FILTER (link IS NULL OR link = '' OR link IN {BARE_LINKS}) AS no_link,
       count(*) FILTER (language IS NULL OR language = '') AS no_language,
       min(last_updated) AS oldest_update, max(last_updated) AS newest_update
FROM gaps GROUP BY ALL"""

SUBJECT_OVERLAP = """WITH listed AS (
    SELECT category, link, count(*) OVER (PARTITION BY category) AS books
    FROM courses WHERE source_name = 'OpenLibrary' AND category IS NOT NULL AND link <> 'https://books.example'
    GROUP BY category, link
)
SELECT a.category AS category_a, b.category AS category_b, a.books AS books_a, b.books AS books_b,
       count(*) AS shared_books, count(*) / (a.books + b.books - count(*)) AS overlap
FROM listed a JOIN listed b ON a.link = b.link AND a.category < b.category GROUP BY 1, 2, 3, 4"""
