"""The recommendation queries restated in DuckDB SQL, by brute force. Tests hold the two to each other."""

from courseshelf.plans.features_sql import STORED_CORPUS, VECTORS
from courseshelf.plans.harvest_sql import ENTRY_COLUMNS, HARVESTED
from courseshelf.plans.stored_lists_sql import NEIGHBOR_ELEMENTS

RANK = "(rank() OVER (PARTITION BY id ORDER BY round(score, 9) DESC))::INT AS rank"

NEIGHBORS = f"""{VECTORS},
scored AS (
    SELECT a.id, b.id AS neighbor_id, category, sum(a.weight * b.weight) AS score
    FROM vectors a JOIN vectors b USING (category, bucket) WHERE a.id <> b.id GROUP BY ALL
),
pairs AS (SELECT * FROM scored WHERE round(score, 9) > 0.395),
ranked AS (SELECT *, {RANK} FROM pairs QUALIFY rank <= 5),
recommended AS (
    SELECT r.id, neighbor_id, title, link, score, rank FROM ranked r JOIN corpus n ON n.id = neighbor_id
)"""

STORED_NEIGHBORS = f"{STORED_CORPUS}, {NEIGHBORS}"

REBUILD_RECOMMENDATIONS = f"WITH {STORED_NEIGHBORS} SELECT * FROM recommended"

RECOMMENDATION_LISTS = f"""WITH {STORED_NEIGHBORS}
SELECT id, list(struct_pack(title, link, score) ORDER BY rank, neighbor_id) AS neighbors
FROM recommended GROUP BY id"""

FIVE_NEIGHBOR_LISTS = (
    f"SELECT id, neighbors[:5] AS neighbors FROM ({RECOMMENDATION_LISTS})"
)

REFRESHED_NEIGHBORS = f"""{HARVESTED},
corpus AS (
    SELECT id, {ENTRY_COLUMNS}, false AS is_new, true AS fitted FROM courses
    UNION ALL
    SELECT concat_ws('/', source_name, fetch_id, pos), {ENTRY_COLUMNS}, true, true FROM harvested
), {NEIGHBORS}"""

HARVEST_THEN_RECOMMEND = f"""WITH {REFRESHED_NEIGHBORS}
SELECT e.link, e.category, e.last_updated, e.is_new, n.title AS neighbor_title, n.link AS neighbor_link,
       n.is_new AS neighbor_is_new, score, rank
FROM ranked r JOIN corpus e ON e.id = r.id JOIN corpus n ON n.id = neighbor_id"""

BACKFILL_RECOMMENDATIONS = f"""WITH {STORED_NEIGHBORS}, {NEIGHBOR_ELEMENTS},
kept AS (SELECT id, pos, 'kept' AS action, title, link, score FROM elements SEMI JOIN courses USING (id))
SELECT * FROM kept
UNION ALL
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY rank, neighbor_id) - 1)::INT, 'filled',
       title, link, score
FROM recommended ANTI JOIN kept USING (id)"""

UPDATE_RECOMMENDATIONS_INCREMENTALLY = f"""WITH
corpus AS (
    SELECT *, last_updated IS NULL OR last_updated < TIMESTAMPTZ '2024-12-01 00:00:00+00' AS fitted FROM courses
), {NEIGHBORS}
SELECT r.id, neighbor_id, score, rank, NOT (e.fitted AND n.fitted) AS is_added
FROM ranked r JOIN corpus e ON e.id = r.id JOIN corpus n ON n.id = neighbor_id"""

SIMILAR_PAIRS = f"""WITH {STORED_NEIGHBORS}
SELECT id, neighbor_id, category,
       CASE WHEN round(score, 9) >= 1 THEN 0 ELSE sqrt(2 - 2 * score) END AS distance, score
FROM pairs"""

# Everything that an approximate search across categories could find.
ALL_CATALOG_WIDE_PAIRS = f"""WITH {STORED_CORPUS}, {VECTORS}
SELECT a.id, b.id AS neighbor_id, sum(a.weight * b.weight) AS score,
       coalesce(a.category = b.category, false) AS same_category
FROM vectors a JOIN vectors b USING (bucket) WHERE a.id <> b.id GROUP BY ALL HAVING round(score, 9) > 0.395"""

RECOMMEND_DISTINCT_WORKS = f"""WITH {STORED_NEIGHBORS},
works AS (
    SELECT p.id, n.link, neighbor_id, n.title, score
    FROM pairs p JOIN corpus e ON e.id = p.id JOIN corpus n ON n.id = neighbor_id
    WHERE n.link IS NOT NULL AND n.link IS DISTINCT FROM e.link
    QUALIFY row_number() OVER (PARTITION BY p.id, n.link ORDER BY round(score, 9) DESC, neighbor_id) = 1
)
SELECT *, {RANK} FROM works QUALIFY rank <= 5"""

BOOKS_FOR_COURSES = f"""WITH {STORED_CORPUS}, {VECTORS},
sourced AS (SELECT vectors.*, source_name, title, link FROM vectors JOIN corpus USING (id)),
pairs AS (
    SELECT c.id, b.id AS book_id, b.title, b.link, b.category, sum(c.weight * b.weight) AS score
    FROM sourced c JOIN sourced b USING (bucket)
    WHERE c.source_name = 'Coursera' AND b.source_name = 'OpenLibrary'
    GROUP BY ALL HAVING round(score, 9) > 0.395
)
SELECT *, {RANK} FROM pairs QUALIFY rank <= 5"""

MATCH_SUBJECTS_TO_CATEGORIES = f"""WITH {STORED_CORPUS}, {VECTORS},
sums AS (
    SELECT source_name, vectors.category, bucket, sum(weight) AS total
    FROM vectors JOIN corpus USING (id) WHERE vectors.category <> 'General' GROUP BY ALL
),
profiles AS (
    SELECT source_name, category, list(coalesce(total, 0) ORDER BY bucket) AS profile
    FROM (SELECT DISTINCT source_name, category FROM sums) CROSS JOIN range(1024) AS buckets(bucket)
         LEFT JOIN sums USING (source_name, category, bucket)
    GROUP BY source_name, category
),
scored AS (
    SELECT b.category AS book_category, c.category AS course_category,
           list_cosine_similarity(b.profile, c.profile) AS score
    FROM profiles b, profiles c WHERE b.source_name = 'OpenLibrary' AND c.source_name = 'Coursera'
)
SELECT book_category,
       (row_number() OVER (PARTITION BY book_category ORDER BY round(score, 9) DESC, course_category))::INT
           AS rank,
       course_category, score
FROM scored QUALIFY rank <= 3"""

SIMILAR_COURSE_GROUPS = f"""WITH RECURSIVE {STORED_NEIGHBORS},
reached(id, origin) AS (
    SELECT id, id FROM courses
    UNION
    SELECT neighbor_id, origin FROM reached JOIN pairs USING (id) WHERE origin < neighbor_id
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY id"""

EXPLAIN_RECOMMENDATIONS = f"""WITH {STORED_NEIGHBORS},
shared_terms AS (
    SELECT r.id, neighbor_id, bucket, min(a.term) AS term
    FROM ranked r JOIN terms a ON a.id = r.id JOIN terms b ON b.id = neighbor_id AND b.term = a.term
         JOIN hashes h ON h.term = a.term
    GROUP BY ALL
),
shared AS (
    SELECT r.id, neighbor_id, score, a.bucket, a.weight * b.weight AS contribution
    FROM ranked r JOIN vectors a ON a.id = r.id JOIN vectors b ON b.id = neighbor_id AND b.bucket = a.bucket
)
SELECT id, neighbor_id, any_value(score) AS score, count(*)::INT AS shared_buckets,
       coalesce(sum(contribution) FILTER (term IS NULL), 0) AS collision_score,
       first(term ORDER BY round(contribution, 9) DESC, bucket) FILTER (term IS NOT NULL) AS top_term,
       first(contribution ORDER BY round(contribution, 9) DESC, bucket) FILTER (term IS NOT NULL)
           AS top_contribution
FROM shared LEFT JOIN shared_terms USING (id, neighbor_id, bucket) GROUP BY id, neighbor_id"""

DISTANCE_LIMIT_SWEEP = f"""WITH {STORED_NEIGHBORS},
limits(max_distance, threshold) AS (
    VALUES (0.5, 0.875), (0.7, 0.755), (0.9, 0.595), (1.0, 0.5), (1.1, 0.395), (1.2, 0.28)
),
swept AS (
    SELECT *, rank() OVER (PARTITION BY id, max_distance ORDER BY round(score, 9) DESC) <= 5 AS is_kept
    FROM scored JOIN limits ON round(score, 9) > threshold
)
SELECT category, max_distance, entry_count, count(id) AS pair_count, count(DISTINCT id) AS covered_entries,
       count(*) FILTER (is_kept) AS kept_rows, avg(score) FILTER (is_kept) AS mean_kept_score
FROM (SELECT category, count(*) AS entry_count FROM courses WHERE category IS NOT NULL GROUP BY ALL)
     CROSS JOIN limits LEFT JOIN swept USING (category, max_distance)
GROUP BY category, max_distance, entry_count"""

RECOMMENDATION_CHURN = f"""WITH {STORED_NEIGHBORS}, {NEIGHBOR_ELEMENTS},
old AS (SELECT DISTINCT id, link, 1 AS was FROM elements WHERE link IS NOT NULL),
new AS (SELECT DISTINCT id, link, 1 AS now FROM recommended WHERE link IS NOT NULL)
SELECT id, CASE WHEN count(was) = 0 THEN 'created' WHEN count(now) = 0 THEN 'deleted'
                WHEN count(was + now) = count(*) THEN 'same' ELSE 'changed' END AS change,
       count(was)::INT AS old_links, count(now)::INT AS new_links, count(was + now)::INT AS kept_links,
       count(was + now) / count(*) AS overlap
FROM old FULL JOIN new USING (id, link) GROUP BY id"""
