"""The browse queries restated in DuckDB SQL, by brute force. Tests hold the two to each other.

DuckDB's regular expressions lack some of Java's constructs, such as look-around, so searches that use
those are tested apart.
"""

from courseshelf.plans.catalog_sql import COMPACT_CATALOG
from courseshelf.plans.features_sql import STORED_CORPUS, TERM_WEIGHTS, TERMS
from courseshelf.plans.recommend_sql import REFRESHED_NEIGHBORS
from courseshelf.plans.stored_lists_sql import NEIGHBOR_ELEMENTS

_FACETS = ["category", "level", "language", "source_name"]
_SELECTED_FACETS = ", ".join(
    f"coalesce(nullif({facet}, ''), 'All') AS {facet}" for facet in _FACETS
)
_FACETS_MATCH = " AND ".join(f"r.{facet} IN ('All', c.{facet})" for facet in _FACETS)
_SEARCH_MATCHES = (
    "(r.search_text = '' OR try(regexp_matches(c.title, r.search_text, 'i')))"
)


def _parse_number_sql(text: str, default: int) -> str:
    digits = rf"regexp_extract({text}, '^[\t-\r\pZ\x{{feff}}]*([+-]?[0-9]+)', 1)"
    return f"coalesce(nullif(try_cast({digits} AS DOUBLE), 0), {default})"


def _percent_sql(score: str) -> str:
    return f"CASE WHEN isfinite({score}) THEN round({score} * 100)::BIGINT END"


REQUESTS = f"""
requests AS (
    SELECT *, page BETWEEN 1 AND 2147483647 AND page_limit BETWEEN 1 AND 2147483647
              AND try(regexp_matches('', search_text)) IS NOT NULL AS is_valid
    FROM (SELECT DISTINCT request_id, received_at, coalesce(search_text, '') AS search_text, {_SELECTED_FACETS},
                 {_parse_number_sql("page", 1)} AS page, {_parse_number_sql("page_limit", 20)} AS page_limit
          FROM browse_requests)
),
matches AS (
    SELECT request_id, id, ceil(row_number() OVER (PARTITION BY request_id ORDER BY id) / page_limit) AS page
    FROM requests r JOIN courses c ON is_valid AND {_FACETS_MATCH} AND {_SEARCH_MATCHES}
)"""

BROWSE_CATALOG = f"""WITH {REQUESTS},
totals AS (
    SELECT request_id, count(id) AS total_items FROM requests LEFT JOIN matches USING (request_id)
    WHERE is_valid GROUP BY ALL
)
SELECT request_id, if(is_valid, 200, 500) AS status, CASE WHEN is_valid THEN page::INT END AS current_page,
       ceil(total_items / page_limit)::BIGINT AS total_pages, total_items, courses.*
FROM requests LEFT JOIN totals USING (request_id) LEFT JOIN matches USING (request_id, page)
     LEFT JOIN courses ON courses.id = matches.id"""

BROWSE_PAGE = """
SELECT *, 2 AS page, (count(*) OVER () + 19) // 20 AS total_pages, count(*) OVER () AS total_items
FROM courses WHERE title ILIKE '%tion%' AND level = 'Unknown' AND language = 'en' AND source_name = 'Coursera'
ORDER BY id LIMIT 20 OFFSET 20"""

INVALID_SEARCH_REPORT = """
SELECT search_text, count(DISTINCT request_id) AS request_count FROM browse_requests
WHERE search_text IS NOT NULL AND try(regexp_matches('', search_text)) IS NULL GROUP BY ALL"""

UNANSWERED_SEARCHES = f"""WITH {REQUESTS},
unanswered AS (
    SELECT search_text, {", ".join(_FACETS)}, count(*) AS request_count, max(received_at) AS last_asked_at
    FROM requests ANTI JOIN matches USING (request_id) WHERE is_valid GROUP BY ALL
)
SELECT *, CASE WHEN search_text <> '' AND NOT EXISTS (FROM courses c WHERE {_SEARCH_MATCHES}) THEN 'search'
               WHEN NOT EXISTS (FROM courses c WHERE {_FACETS_MATCH}) THEN 'facets'
               ELSE 'combination' END AS cause
FROM unanswered r"""

COURSE_DETAILS = """WITH asked AS (
    SELECT DISTINCT request_id, course_id, regexp_full_match(course_id, '[0-9a-fA-F]{24}') AS is_well_formed
    FROM lookup_requests WHERE route = 'detail'
)
SELECT request_id, CASE WHEN NOT is_well_formed THEN 400 WHEN id IS NULL THEN 404 ELSE 200 END AS status,
       courses.*
FROM asked LEFT JOIN courses ON is_well_formed AND id = lower(course_id)"""

REDIRECTED_COURSE_DETAILS = f"""
SELECT request_id, status, coalesce(NOT is_kept, false) AS redirected, courses.*
FROM ({COURSE_DETAILS}) d LEFT JOIN ({COMPACT_CATALOG}) f ON f.id = d.id LEFT JOIN courses ON courses.id = kept_id"""

# No logged request names a harvested entry, so the details are those of the earlier catalog.
REFRESH_THEN_SERVE = f"""WITH {REFRESHED_NEIGHBORS}
SELECT 'detail' AS route, * FROM ({COURSE_DETAILS})
UNION ALL BY NAME
SELECT DISTINCT 'categories' AS route, 200 AS status, category FROM corpus
UNION ALL BY NAME
SELECT 'similar' AS route, request_id, 200 AS status, title, link, score,
       (count(id) OVER (PARTITION BY request_id))::INT AS neighbor_count
FROM (SELECT DISTINCT request_id, course_id FROM lookup_requests WHERE route = 'similar')
     LEFT JOIN recommended ON id = course_id"""

REQUESTED_ENTRIES = f"SELECT DISTINCT * EXCLUDE (request_id, status) FROM ({COURSE_DETAILS}) WHERE status = 200"

SIMILAR_LOOKUP = f"""WITH {NEIGHBOR_ELEMENTS}
SELECT request_id, (count(pos) OVER (PARTITION BY request_id))::INT AS neighbor_count, pos, title, link, score,
       {_percent_sql("score")} AS match_percent
FROM (SELECT DISTINCT request_id, course_id FROM lookup_requests WHERE route = 'similar')
     LEFT JOIN elements ON id = course_id"""

SEARCH_TITLES = f"""
SELECT search_text, id, title
FROM (SELECT DISTINCT search_text FROM browse_requests WHERE search_text <> '') r
     JOIN courses c ON {_SEARCH_MATCHES}"""

RANKED_SEARCH = rf"""WITH {STORED_CORPUS}, {TERMS}, {TERM_WEIGHTS},
weights AS (
    SELECT id, term, term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY id)) AS weight
    FROM terms JOIN term_idfs USING (term) WHERE idf > 0
),
asked AS (
    SELECT DISTINCT search_text, unnest(regexp_split_to_array(lower(search_text), '[\t-\r ]')) AS term
    FROM browse_requests
),
scored AS (
    SELECT search_text, id, sum(weight) AS score FROM asked JOIN weights USING (term) WHERE term <> ''
    GROUP BY ALL
)
SELECT search_text,
       (row_number() OVER (PARTITION BY search_text ORDER BY round(score, 9) DESC, id))::INT AS rank,
       id, title, score
FROM scored JOIN courses USING (id) QUALIFY rank <= 20"""

LIST_CATEGORIES = "SELECT DISTINCT category FROM courses"

FACET_VALUES = " UNION ALL ".join(
    f"SELECT '{facet}' AS facet, {facet} AS value, count(*) AS entry_count FROM courses GROUP BY {facet}"
    for facet in ["language", "level", "source_name"]
)

FACET_PAGE_COUNTS = f"""
SELECT {", ".join(f"coalesce(c.{facet}, 'All') AS {facet}" for facet in _FACETS)},
       count(*) AS total_items, ceil(count(*) / 20)::BIGINT AS total_pages
FROM courses c GROUP BY CUBE ({", ".join(f"c.{facet}" for facet in _FACETS)})
HAVING count(*) > 0
   AND {" AND ".join(f"(grouping(c.{facet}) = 1 OR c.{facet} NOT IN ('', 'All'))" for facet in _FACETS)}"""

CATEGORY_LISTING_PAGES = """WITH listed AS (
    SELECT 'All' AS listing, * FROM courses
    UNION ALL
    SELECT category, * FROM courses WHERE category NOT IN ('', 'All')
)
SELECT listing, id, (row_number() OVER by_id + 19) // 20 AS page,
       ((row_number() OVER by_id - 1) % 20 + 1)::INT AS slot,
       (count(*) OVER (PARTITION BY listing) + 19) // 20 AS total_pages, title,
       if(description <> '', description[:100] || '...', 'No description') AS snippet,
       category, source_name, language
FROM listed WINDOW by_id AS (PARTITION BY listing ORDER BY id)"""

PUBLISH_COURSE_DOCUMENTS = f"""
SELECT id, title, description, language, level, source_name, link,
       coalesce(list_count(s.neighbors), 0)::INT AS neighbor_count,
       coalesce([{{title: n.title, link: n.link, match_percent: {_percent_sql("n.score")}}}
                 FOR n IN s.neighbors IF n IS NOT NULL], []) AS neighbors
FROM courses LEFT JOIN stored_recommendations s USING (id)"""
