"""DuckDB SQL equivalents of the exact queries in ``similarity``, using brute-force pairwise comparison."""

from panelcast.queries.exploration_sql import CLIENT_PROFILE, CLIENT_TOTALS

COSINE_NEIGHBORS = f"""
WITH vectors AS (
    SELECT client_nr, list_append(flatten(list([mean, std, median, max, min] ORDER BY measure)), max(crg)) AS v
    FROM ({CLIENT_PROFILE}) GROUP BY client_nr HAVING list_dot_product(v, v) > 0),
pairs AS (
    SELECT a.client_nr, b.client_nr AS neighbor_nr, list_cosine_similarity(a.v, b.v) AS similarity
    FROM vectors a JOIN vectors b ON a.client_nr <> b.client_nr)
SELECT client_nr,
       (row_number() OVER (PARTITION BY client_nr ORDER BY round(similarity, 9) DESC, neighbor_nr))::INT
           AS neighbor_rank,
       neighbor_nr, similarity
FROM pairs QUALIFY neighbor_rank <= 30
"""

NEIGHBOR_APPLICATION_TOTALS = f"""
WITH totals AS ({CLIENT_TOTALS})
SELECT own.client_nr, own.total_applications, count(*) AS n_neighbors,
       count(*) FILTER (other.total_applications > 0) AS n_applying, avg(other.total_applications) AS neighbor_mean
FROM ({COSINE_NEIGHBORS}) neighbors
JOIN totals own ON own.client_nr = neighbors.client_nr
JOIN totals other ON other.client_nr = neighbors.neighbor_nr
GROUP BY ALL
"""
