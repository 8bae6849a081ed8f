"""The queries on stored lists restated in DuckDB SQL. Tests hold the two to each other."""

from courseshelf.plans.catalog_sql import ORDER_BY_LATEST

NEIGHBOR_ELEMENTS = """
elements AS (
    SELECT id, pos, element.title, element.link, element.score
    FROM (SELECT id, unnest(neighbors) AS element, (generate_subscripts(neighbors, 1) - 1)::INT AS pos
          FROM stored_recommendations)
)"""

GRAPH = f"""{NEIGHBOR_ELEMENTS},
nodes AS (SELECT DISTINCT link FROM courses WHERE link IS NOT NULL),
edges AS (
    SELECT DISTINCT owner.link, elements.link AS target
    FROM elements JOIN courses owner USING (id)
    WHERE elements.link IN (SELECT link FROM nodes) AND elements.link <> owner.link
)"""

REPAIR_STORED_RECOMMENDATIONS = f"""WITH {NEIGHBOR_ELEMENTS},
newest AS (SELECT link, title FROM courses QUALIFY row_number() OVER (PARTITION BY link {ORDER_BY_LATEST}) = 1)
SELECT id, e.link, newest.title, max(score) AS score,
       (rank() OVER (PARTITION BY id ORDER BY max(score) DESC))::INT AS rank
FROM elements e JOIN courses owner USING (id) JOIN newest ON newest.link = e.link
WHERE isfinite(score) AND e.link IS DISTINCT FROM owner.link
GROUP BY id, e.link, newest.title QUALIFY rank <= 5"""

RECOMMENDATION_COVERAGE = f"""WITH {NEIGHBOR_ELEMENTS},
held AS (SELECT e.link FROM elements e JOIN courses owner USING (id) WHERE e.link IS DISTINCT FROM owner.link)
SELECT category, count(*) AS entry_count, count(*) FILTER (len(neighbors) > 0) AS with_list,
       count(*) FILTER (len(neighbors) >= 5) AS with_full_list,
       count(*) FILTER (link IN (SELECT link FROM held)) AS recommended, with_list / entry_count AS coverage
FROM courses LEFT JOIN stored_recommendations USING (id) GROUP BY category"""

MOST_RECOMMENDED_LINKS = f"""WITH {NEIGHBOR_ELEMENTS}
SELECT link, count(DISTINCT id) AS list_count, count(*) AS mentions,
       avg(score) FILTER (isfinite(score)) AS mean_score,
       link IN (SELECT link FROM courses WHERE link IS NOT NULL) AS in_catalog,
       rank() OVER (ORDER BY count(DISTINCT id) DESC) AS rank
FROM elements WHERE link IS NOT NULL GROUP BY link"""

_PAGERANK_STEPS = ",".join(f"""
step{step + 1} AS MATERIALIZED (
    SELECT degrees.*, 0.15 / n + 0.85 * (coalesce(inflow, 0) + stranded / n) AS importance
    FROM degrees
    CROSS JOIN (SELECT coalesce(sum(importance), 0) AS stranded FROM step{step} WHERE out_links = 0)
    LEFT JOIN (SELECT target, sum(importance / out_links) AS inflow
               FROM step{step} JOIN edges USING (link) GROUP BY target) ON target = link
)""" for step in range(20))

RECOMMENDATION_PAGERANK = f"""WITH {GRAPH},
degrees AS MATERIALIZED (
    SELECT link, count(*) OVER () AS n, (SELECT count(*) FROM edges WHERE target = nodes.link) AS in_links,
           (SELECT count(*) FROM edges WHERE edges.link = nodes.link) AS out_links
    FROM nodes
),
step0 AS (SELECT *, 1 / n AS importance FROM degrees), {_PAGERANK_STEPS}
SELECT link, importance, in_links, out_links FROM step20"""

RECOMMENDATION_REACH = f"""WITH RECURSIVE {GRAPH},
starts AS (
    SELECT DISTINCT link FROM courses WHERE category NOT IN ('', 'All')
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY id) <= 20
),
routes(link, hops, nearest_start) USING KEY (link) AS (
    SELECT link, 0, link FROM starts WHERE link IS NOT NULL
    UNION ALL
    SELECT target, min(hops) + 1, min(nearest_start) FROM routes JOIN edges USING (link)
    WHERE target NOT IN (SELECT link FROM recurring.routes) GROUP BY target
)
SELECT link, hops, nearest_start FROM nodes LEFT JOIN routes USING (link)"""
