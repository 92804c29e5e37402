"""DuckDB SQL for the catalog audits."""

from cairnwatch.functions.expressions_sql import (
    distance_km,
    json_object,
    strip_whitespace,
)
from cairnwatch.plans.catalog_sql import HUT_NODES, IN_BOX

REJECTED_HUT_NODES = f"""
FROM (
    SELECT id,
        CASE WHEN coalesce({strip_whitespace("name")}, '') = '' THEN 'no_name'
            WHEN lower(name) = 'unnamed hut' THEN 'placeholder_name'
            WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinate'
            WHEN lat = 0 OR lon = 0 THEN 'zero_coordinate'
            WHEN NOT EXISTS (FROM region_boxes WHERE {IN_BOX}) THEN 'outside_regions'
        END AS reason,
        name, lat, lon
    FROM {HUT_NODES}
)
WHERE reason IS NOT NULL
"""

REGION_OVERLAP_CLAIMS = f"""
WITH held AS (
    SELECT hut_id, priority, box.region AS box_region FROM huts JOIN region_boxes box ON {IN_BOX}
), winners AS (
    SELECT hut_id, arg_min(box_region, priority) AS winning_region FROM held GROUP BY hut_id
)
SELECT box_region, winning_region, count(*) AS hut_count,
    count(*) / sum(count(*)) OVER (PARTITION BY box_region) AS share
FROM held JOIN winners USING (hut_id)
GROUP BY box_region, winning_region
"""

MISPLACED_HUTS = f"""
SELECT hut_id, name, region,
    (SELECT arg_min(box.region, priority) FROM region_boxes box WHERE {IN_BOX}) AS box_region,
    EXISTS (FROM region_boxes box WHERE box.region = huts.region AND {IN_BOX}) AS in_own_box
FROM huts
WHERE region IS DISTINCT FROM box_region
"""

BLOCKLIST_IMPACT = """
WITH verdicts AS (
    SELECT hut_id, region, word, contains(lower(name), word) AS hit
    FROM (SELECT *, unnest(['rifugio', 'bivacco', 'malga', 'unknown', 'unnamed']) AS word FROM huts)
)
SELECT coalesce(region, 'Unknown') AS region, word, count(*) AS region_huts,
    count(*) FILTER (hit) AS blocked,
    count(*) FILTER (hit AND hits = 1) AS blocked_only,
    count(*) FILTER (hit) / count(*) AS blocked_share
FROM (SELECT *, count(*) FILTER (hit) OVER (PARTITION BY hut_id) AS hits FROM verdicts)
GROUP BY 1, 2
"""

MAP_FETCH_HEALTH = f"""
SELECT coalesce(region, 'Unknown') AS region,
    count(*) AS responses,
    count(*) - count(answer) AS failed_responses,
    count(DISTINCT request_id) AS requests,
    count(DISTINCT request_id) FILTER (attempt > 1) AS retried_requests,
    requests - count(DISTINCT request_id) FILTER (answer IS NOT NULL) AS lost_requests,
    coalesce(sum(json_array_length(answer, '$.elements')), 0)::BIGINT AS nodes
FROM (SELECT *, if(http_status = 200, {json_object("body")}, NULL) AS answer FROM map_responses)
GROUP BY 1
"""

DUPLICATE_HUT_SITES = f"""
WITH RECURSIVE links AS (
    SELECT one.hut_id, other.hut_id AS linked
    FROM huts one JOIN huts other ON {distance_km("one", "other")} <= 0.1
), reach AS (
    SELECT hut_id, hut_id AS reached FROM huts
    UNION
    SELECT reach.hut_id, linked FROM reach JOIN links ON links.hut_id = reached
)
SELECT hut_id, min(reached) AS site_id, count(*) AS site_size FROM reach GROUP BY hut_id
"""
