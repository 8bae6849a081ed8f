"""The harvest queries restated in DuckDB SQL over the input tables. Tests hold the two to each other."""

BARE_LINKS = "('https://courses.example/learn/', 'https://books.example')"
ENTRY_COLUMNS = (
    "title, description, category, language, level, source_name, link, last_updated"
)
SUBJECT_LABEL = """array_to_string([upper(word[1]) || lower(word[2:])
                                    FOR word IN split(replace(subject, '_', ' '), ' ')], ' ')"""

TASKS = """
totals AS (
    SELECT run_id, coalesce(CASE WHEN json_type(total) IN ('BIGINT', 'UBIGINT')
                                 THEN try_cast(total AS BIGINT) END, 0) AS total
    FROM (SELECT run_id, json_extract(try_cast(probe_body AS JSON), '$.paging.total') AS total
          FROM harvest_runs)
),
tasks AS (
    SELECT run_id, 'Coursera' AS source_name, NULL::VARCHAR AS subject,
           unnest(range(0, total, 100)) AS page_offset
    FROM totals
    UNION ALL
    SELECT run_id, 'OpenLibrary', subject, unnest(range(0, 1000, 100)) FROM harvest_runs, book_subjects
)"""

RESPONSES = f"""
responses AS (
    SELECT DISTINCT 'Coursera' AS source_name, 'elements' AS list_key, * FROM course_pages
    UNION ALL BY NAME
    SELECT DISTINCT 'OpenLibrary' AS source_name, 'works' AS list_key, * FROM book_pages
),
parsed AS (
    SELECT *, try_cast(body AS JSON) AS document,
           CASE WHEN json_type(document, '$.' || list_key) = 'ARRAY' AND status = 200
                THEN json_extract(json_extract(document, '$.' || list_key), '$[*]') END AS items
    FROM responses
),
records AS (
    SELECT *, coalesce(json_type(item) = 'OBJECT', false) AS is_object,
           json_extract_string(item, '$.subject[*]')[1:5] AS topics,
           NOT is_object OR coalesce(CASE source_name
               WHEN 'Coursera' THEN json_type(item, '$.primaryLanguages') = 'NULL'
                                    OR json_array_length(item, '$.primaryLanguages') = 0
                                    OR json_type(item, '$.domainTypes[0]') = 'NULL'
               ELSE list_count(topics) < len(topics) END, false) AS faulty
    FROM (SELECT source_name, fetch_id, unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INT AS pos
          FROM parsed)
),
verdicts AS (
    SELECT * EXCLUDE (document, items, faults), len(items)::INT AS record_count,
           CASE WHEN items IS NOT NULL THEN coalesce(faults, 0) END::INT AS faulty_count,
           CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'bad_status'
                WHEN document IS NULL THEN 'bad_json' WHEN items IS NULL THEN 'no_list'
                WHEN faults > 0 THEN 'bad_record' ELSE 'ok' END AS verdict
    FROM parsed LEFT JOIN (SELECT source_name, fetch_id, count_if(faulty) AS faults FROM records GROUP BY ALL)
         USING (source_name, fetch_id)
),
mapped AS (
    SELECT source_name, fetch_id, run_id, subject, page_offset, verdict, pos, faulty,
           fetched_at AS last_updated,
           unnest(CASE source_name WHEN 'Coursera' THEN {{
               title: if(json_exists(item, '$.name'), item ->> '$.name', ''),
               description: if(json_exists(item, '$.description'), item ->> '$.description', ''),
               category: if(json_exists(item, '$.domainTypes[0].subdomainId'),
                            item ->> '$.domainTypes[0].subdomainId', 'General'),
               language: if(json_exists(item, '$.primaryLanguages[0]'),
                            item ->> '$.primaryLanguages[0]', 'en'),
               level: 'Unknown',
               link: concat('https://courses.example/learn/', item ->> '$.slug')
           }} ELSE {{
               title: if(json_exists(item, '$.title'), item ->> '$.title', 'Unknown Title'),
               description: if(list_count(topics) > 0, 'Topics: ' || array_to_string(topics, ', '),
                               'No description available'),
               category: {SUBJECT_LABEL},
               language: 'en',
               level: 'N/A',
               link: concat('https://books.example', item ->> '$.key')
           }} END)
    FROM records JOIN verdicts USING (source_name, fetch_id) WHERE is_object
)"""

HARVESTED = f"""{TASKS}, {RESPONSES},
outcomes AS (
    SELECT t.*, v.* EXCLUDE (run_id, source_name, subject, page_offset), count(fetch_id) OVER task AS attempts
    FROM tasks t LEFT JOIN verdicts v
         ON t.run_id = v.run_id AND t.source_name = v.source_name AND t.page_offset = v.page_offset
         AND t.subject IS NOT DISTINCT FROM v.subject
    WINDOW task AS (PARTITION BY t.run_id, t.source_name, t.subject, t.page_offset)
    QUALIFY row_number() OVER (task ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
planned_records AS (SELECT * FROM mapped SEMI JOIN outcomes USING (source_name, fetch_id)),
harvested AS (SELECT * FROM planned_records WHERE verdict = 'ok')"""

PLAN_HARVEST_TASKS = f"WITH {TASKS} SELECT * FROM tasks"

FETCH_FEED_PAGES = f"""WITH {HARVESTED}
SELECT run_id, source_name, subject, page_offset, status,
       if(fetch_id IS NULL, 'not recorded', error_text) AS error_text, strlen(body) AS body_bytes
FROM outcomes"""

VALIDATE_FEED_PAGES = f"""WITH {RESPONSES}
SELECT source_name, fetch_id, verdict, record_count, faulty_count FROM verdicts"""

HARVEST_COURSE_FEED = f"""WITH {HARVESTED}
SELECT run_id, page_offset, pos, {ENTRY_COLUMNS} FROM harvested WHERE source_name = 'Coursera'"""

HARVEST_BOOK_FEED = f"""WITH {HARVESTED}
SELECT run_id, subject, page_offset, pos, {ENTRY_COLUMNS} FROM harvested WHERE source_name = 'OpenLibrary'"""

# New ids are arbitrary, so this leaves them null.
HARVESTED_CATALOG_WITHOUT_NEW_IDS = f"""WITH {HARVESTED}
SELECT id, {ENTRY_COLUMNS}, false AS is_new FROM courses
UNION ALL
SELECT NULL, {ENTRY_COLUMNS}, true FROM harvested"""

FETCH_AND_LOAD_RUNS = f"""WITH {HARVESTED},
feeds AS (
    SELECT run_id, total, json_type(try_cast(probe_body AS JSON)) IS DISTINCT FROM 'OBJECT' AS probe_failed,
           unnest(['Coursera', 'OpenLibrary']) AS source_name
    FROM totals JOIN harvest_runs USING (run_id)
),
counted AS (
    SELECT run_id, source_name, total, probe_failed, count(page_offset) AS requested_pages,
           count(page_offset) FILTER (verdict IS DISTINCT FROM 'ok') AS lost_pages,
           coalesce(sum(record_count) FILTER (verdict = 'ok'), 0)::BIGINT AS written_rows
    FROM feeds LEFT JOIN outcomes USING (run_id, source_name) GROUP BY ALL
)
SELECT run_id, source_name,
       CASE WHEN source_name = 'Coursera' AND probe_failed THEN 'probe_failed'
            WHEN requested_pages > 0 AND lost_pages = requested_pages THEN 'failed'
            WHEN lost_pages > 0 THEN 'partial' WHEN written_rows = 0 THEN 'empty' ELSE 'complete' END AS outcome,
       CASE WHEN source_name = 'Coursera' AND NOT probe_failed THEN total END AS reported_total,
       requested_pages, lost_pages, written_rows
FROM counted"""

RESUME_HARVEST = f"""WITH {HARVESTED}
SELECT run_id, count(*) FILTER (source_name = 'Coursera') AS course_rows,
       count(*) FILTER (source_name = 'OpenLibrary') AS book_rows,
       count(pos) AS distinct_ids, max(last_updated) AS newest_entry
FROM harvest_runs LEFT JOIN harvested USING (run_id) GROUP BY run_id"""

SALVAGE_REJECTED_PAGES = f"""WITH {HARVESTED}
SELECT fetch_id, pos, {ENTRY_COLUMNS}, faulty AS repaired FROM planned_records WHERE verdict = 'bad_record'"""

REFETCH_PLAN = f"""WITH {HARVESTED}
SELECT run_id, source_name, subject, page_offset, coalesce(verdict, 'missing') AS reason, attempts,
       fetched_at AS last_attempt_at
FROM outcomes WHERE verdict IS DISTINCT FROM 'ok'"""

HARVEST_RUN_REPORT = f"""WITH {HARVESTED},
feeds AS (SELECT *, unnest(['Coursera', 'OpenLibrary']) AS source_name FROM totals),
yields AS (
    SELECT run_id, source_name, count(*) AS entries, count(DISTINCT link) AS links FROM harvested GROUP BY ALL
)
SELECT run_id, source_name, count(page_offset) AS planned_pages,
       count(page_offset) FILTER (verdict IS NULL) AS missing_pages,
       count(*) FILTER (verdict <> 'ok') AS failed_pages,
       count(*) FILTER (verdict = 'ok' AND record_count = 0) AS empty_pages,
       count(*) FILTER (verdict = 'ok' AND record_count > 0) AS filled_pages,
       coalesce(max(entries), 0) AS entry_count, coalesce(max(links), 0) AS distinct_links,
       max(total) FILTER (source_name = 'Coursera') AS reported_total
FROM feeds LEFT JOIN outcomes USING (run_id, source_name) LEFT JOIN yields USING (run_id, source_name)
GROUP BY run_id, source_name"""

HARVEST_RUN_DIFF = f"""WITH {HARVESTED},
snapshots AS (
    SELECT * FROM harvested WHERE link NOT IN {BARE_LINKS}
    QUALIFY row_number() OVER (PARTITION BY run_id, link, category
                               ORDER BY last_updated DESC, page_offset DESC, pos DESC, subject DESC) = 1
),
runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id FROM harvest_runs),
seen AS (
    SELECT DISTINCT r.*, link, category
    FROM runs r JOIN snapshots s ON s.run_id IN (r.run_id, r.previous_run_id)
)
SELECT w.*, CASE WHEN o.link IS NULL THEN 'added' WHEN n.link IS NULL THEN 'unseen' ELSE 'changed' END AS change,
       o.title AS old_title, n.title AS new_title
FROM seen w
LEFT JOIN snapshots n ON n.run_id = w.run_id AND n.link = w.link AND n.category IS NOT DISTINCT FROM w.category
LEFT JOIN snapshots o
     ON o.run_id = w.previous_run_id AND o.link = w.link AND o.category IS NOT DISTINCT FROM w.category
WHERE [o.link, o.title, o.description, o.language] IS DISTINCT FROM [n.link, n.title, n.description, n.language]"""

FEED_FIELD_PROFILE = f"""WITH {RESPONSES},
objects AS (
    SELECT source_name, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day, item,
           count(*) OVER (PARTITION BY source_name, fetch_day) AS day_records
    FROM records JOIN responses USING (source_name, fetch_id) WHERE is_object
),
fields AS (SELECT *, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS kind FROM objects)
SELECT source_name, fetch_day, field,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS record_count,
       (max(day_records) - sum(count(*)) OVER (PARTITION BY source_name, fetch_day, field))::BIGINT
           AS absent_count
FROM fields GROUP BY 1, 2, 3, 4"""
