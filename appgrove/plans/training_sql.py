"""Reference SQL (DuckDB dialect) for the feature, model, evaluation and serving jobs.

The neighbour search here is an exhaustive search over every (query, point) pair: a
statement of the result for tests on small tables, independent of the grid join the
jobs use.
"""

from appgrove.plans.exploration_sql import CLEANED_INPUTS_CTES

# Feature rows of the entertainment segment (as_of 2022-11-15), the index points and the seeds.
FEATURE_CTES = r"""
with_breadth AS (
  SELECT s.*, b.count_per_user_app FROM segment s LEFT JOIN segment_breadth b ON s.USER_ID = b.USER_ID
),
apps_dated AS (
  SELECT ITEM_ID, PRODUCT_CATEGORY, TIMESTAMP, make_timestamp(TIMESTAMP * 1000000) AS app_created_date FROM apps
),
with_items AS (
  SELECT w.*, a.PRODUCT_CATEGORY, a.TIMESTAMP, a.app_created_date
  FROM with_breadth w LEFT JOIN apps_dated a ON w.ITEM_ID = a.ITEM_ID
),
with_ages AS (
  SELECT *,
    (12 * (2022 - year(app_created_date)) + 11 - month(app_created_date))::BIGINT AS months_apps,
    (12 * (2022 - year(user_created_date)) + 11 - month(user_created_date))::BIGINT AS months_linker
  FROM with_items
),
codes AS (
  SELECT PRODUCT_CATEGORY, (dense_rank() OVER (ORDER BY PRODUCT_CATEGORY) - 1)::BIGINT AS code
  FROM (SELECT DISTINCT PRODUCT_CATEGORY FROM with_items WHERE PRODUCT_CATEGORY IS NOT NULL)
),
coded AS (
  SELECT w.*, COALESCE(c.code, -1)::BIGINT AS PRODUCT_CATEGORY_mapping
  FROM with_ages w LEFT JOIN codes c ON w.PRODUCT_CATEGORY = c.PRODUCT_CATEGORY
),
deduped AS (SELECT DISTINCT * FROM coded),
features AS (
  SELECT USER_ID, ITEM_ID, PRODUCT_CATEGORY_mapping, count_per_user_app, months_apps, months_linker, app_created_date,
    CASE WHEN count_per_user_app > 8 THEN 'first'
         WHEN count_per_user_app BETWEEN 5 AND 8 THEN 'second'
         WHEN count_per_user_app <= 3 THEN 'third' ELSE 'unassigned' END AS tier
  FROM deduped
),
points AS (
  SELECT ITEM_ID, PRODUCT_CATEGORY_mapping AS p0, months_apps AS p1, months_linker AS p2 FROM features
  WHERE tier = 'first' AND PRODUCT_CATEGORY_mapping IS NOT NULL AND months_apps IS NOT NULL AND months_linker IS NOT NULL
),
seeds AS (
  SELECT USER_ID, PRODUCT_CATEGORY_mapping, months_apps, months_linker FROM features
  QUALIFY row_number() OVER (PARTITION BY USER_ID ORDER BY app_created_date ASC NULLS LAST, ITEM_ID ASC NULLS LAST,
          months_linker ASC NULLS LAST, PRODUCT_CATEGORY_mapping ASC NULLS LAST, months_apps ASC NULLS LAST) = 1
),
seed_knn AS (
  SELECT s.USER_ID, p.ITEM_ID,
    ((p.p0 - s.PRODUCT_CATEGORY_mapping) ** 2 + (p.p1 - s.months_apps) ** 2 + (p.p2 - s.months_linker) ** 2)::BIGINT AS sq_distance,
    row_number() OVER (PARTITION BY s.USER_ID ORDER BY sq_distance, p.ITEM_ID)::BIGINT AS neighbour_rank
  FROM seeds s CROSS JOIN points p
  WHERE s.PRODUCT_CATEGORY_mapping IS NOT NULL AND s.months_apps IS NOT NULL AND s.months_linker IS NOT NULL
  QUALIFY neighbour_rank <= 25
),
seed_items AS (
  SELECT USER_ID, ITEM_ID, MIN(neighbour_rank) AS first_rank FROM seed_knn GROUP BY USER_ID, ITEM_ID
),
seed_ranked AS (
  SELECT USER_ID, row_number() OVER (PARTITION BY USER_ID ORDER BY first_rank)::BIGINT AS rank, ITEM_ID, first_rank::BIGINT AS first_rank
  FROM seed_items
),
cohort AS (
  SELECT USER_ID, ITEM_ID, PRODUCT_CATEGORY_mapping, count_per_user_app, months_apps, months_linker, app_created_date
  FROM features WHERE tier = 'second' AND count_per_user_app >= 8
),
cohort_numbered AS (
  SELECT *, row_number() OVER (PARTITION BY USER_ID ORDER BY app_created_date ASC NULLS LAST, ITEM_ID ASC NULLS LAST,
          months_linker ASC NULLS LAST, PRODUCT_CATEGORY_mapping ASC NULLS LAST, months_apps ASC NULLS LAST) AS rn
  FROM cohort
),
relevant AS (
  SELECT u.USER_ID, COALESCE(r.apps, []::VARCHAR[]) AS relevant_apps
  FROM (SELECT DISTINCT USER_ID FROM cohort) u
  LEFT JOIN (
    SELECT USER_ID, list(ITEM_ID ORDER BY ITEM_ID ASC NULLS LAST) AS apps
    FROM (SELECT DISTINCT USER_ID, ITEM_ID FROM cohort_numbered WHERE rn > 1) GROUP BY USER_ID
  ) r ON u.USER_ID = r.USER_ID
),
cases AS (
  SELECT r.USER_ID, r.relevant_apps, s.PRODUCT_CATEGORY_mapping, s.months_apps, s.months_linker
  FROM relevant r LEFT JOIN (SELECT * FROM cohort_numbered WHERE rn = 1) s ON r.USER_ID = s.USER_ID
),
first_cases AS (SELECT * FROM cases ORDER BY USER_ID LIMIT 100),
case_knn AS (
  SELECT c.USER_ID, p.ITEM_ID,
    row_number() OVER (PARTITION BY c.USER_ID ORDER BY
      ((p.p0 - c.PRODUCT_CATEGORY_mapping) ** 2 + (p.p1 - c.months_apps) ** 2 + (p.p2 - c.months_linker) ** 2), p.ITEM_ID) AS neighbour_rank
  FROM first_cases c CROSS JOIN points p
  WHERE c.PRODUCT_CATEGORY_mapping IS NOT NULL AND c.months_apps IS NOT NULL AND c.months_linker IS NOT NULL
  QUALIFY neighbour_rank <= 25
),
case_lists AS (
  SELECT USER_ID, list(ITEM_ID ORDER BY first_rank) AS preds FROM (
    SELECT USER_ID, ITEM_ID, MIN(neighbour_rank) AS first_rank FROM case_knn GROUP BY USER_ID, ITEM_ID
    QUALIFY row_number() OVER (PARTITION BY USER_ID ORDER BY first_rank) <= 6
  ) GROUP BY USER_ID
),
scored AS (
  SELECT c.USER_ID, c.relevant_apps, COALESCE(l.preds, []::VARCHAR[]) AS predictions_rec_model,
         ['MOBILE_APP', 'CLUBHOUSE', 'VIDEO', 'PRODUCT', 'TWITTER', 'HEADER'] AS baseline
  FROM first_cases c LEFT JOIN case_lists l ON c.USER_ID = l.USER_ID
),
per_user AS (
  SELECT USER_ID, 'model' AS method, len(list_intersect(predictions_rec_model, relevant_apps))::BIGINT AS hits,
         CASE WHEN len(predictions_rec_model) = 0 THEN 0.0 ELSE len(list_intersect(predictions_rec_model, relevant_apps)) / len(predictions_rec_model) END AS precision,
         CASE WHEN len(relevant_apps) = 0 THEN 0.0 ELSE len(list_intersect(predictions_rec_model, relevant_apps)) / len(relevant_apps) END AS recall
  FROM scored
  UNION ALL
  SELECT USER_ID, 'baseline', len(list_intersect(baseline, relevant_apps))::BIGINT,
         len(list_intersect(baseline, relevant_apps)) / 6,
         CASE WHEN len(relevant_apps) = 0 THEN 0.0 ELSE len(list_intersect(baseline, relevant_apps)) / len(relevant_apps) END
  FROM scored
)
"""


def _with(body: str) -> str:
    return "WITH " + CLEANED_INPUTS_CTES.strip() + ",\n" + FEATURE_CTES.strip() + "\n" + body.strip() + "\n"


_SEGMENT_COLUMNS = "USER_ID, ITEM_ID, SOURCE_FILE, INGESTED_AT, user_created_date, VERTICALS, count_per_user_app"
ATTACH_USER_BREADTH_SQL = _with(f"SELECT {_SEGMENT_COLUMNS} FROM with_breadth")
ATTACH_ITEM_ATTRIBUTES_SQL = _with(
    f"SELECT {_SEGMENT_COLUMNS}, PRODUCT_CATEGORY, TIMESTAMP, app_created_date FROM with_items"
)
AGE_IN_MONTHS_SQL = _with(
    f"SELECT {_SEGMENT_COLUMNS}, PRODUCT_CATEGORY, TIMESTAMP, app_created_date, months_apps, months_linker FROM with_ages"
)
CATEGORY_CODES_SQL = _with("SELECT PRODUCT_CATEGORY, code FROM codes")
DEDUP_FEATURE_ROWS_SQL = _with(
    f"SELECT {_SEGMENT_COLUMNS}, PRODUCT_CATEGORY, TIMESTAMP, app_created_date, months_apps, months_linker, "
    "PRODUCT_CATEGORY_mapping FROM deduped"
)
PREPARE_TRAINING_DATA_SQL = _with("SELECT * FROM features")
FEATURE_VECTORS_SQL = _with(
    "SELECT ITEM_ID, p0 AS PRODUCT_CATEGORY_mapping, p1 AS months_apps, p2 AS months_linker FROM points"
)
FIT_RECOMMENDER_SQL = _with("""
SELECT p0 AS PRODUCT_CATEGORY_mapping, p1 AS months_apps, p2 AS months_linker, ITEM_ID, COUNT(*)::BIGINT AS weight
FROM points GROUP BY ALL
""")
USER_SEEDS_SQL = _with("SELECT * FROM seeds")
KNN_JOIN_SQL = _with("SELECT USER_ID, neighbour_rank, ITEM_ID, sq_distance FROM seed_knn")
TOP_N_ITEMS_SQL = _with("SELECT USER_ID, rank, ITEM_ID, first_rank FROM seed_ranked WHERE rank <= 100")
RECOMMEND_ALL_USERS_SQL = _with("SELECT USER_ID, rank, ITEM_ID FROM seed_ranked WHERE rank <= 6")
RECOMMEND_EXCLUDING_OWNED_SQL = _with("""
SELECT USER_ID, new_rank AS rank, ITEM_ID FROM (
  SELECT USER_ID, ITEM_ID, row_number() OVER (PARTITION BY USER_ID ORDER BY first_rank)::BIGINT AS new_rank
  FROM seed_ranked r
  WHERE NOT EXISTS (SELECT 1 FROM clean_interactions o WHERE o.USER_ID = r.USER_ID AND o.ITEM_ID = r.ITEM_ID)
) WHERE new_rank <= 6
""")
EVALUATION_COHORT_SQL = _with("SELECT * FROM cohort")
ORDERED_ITEM_HISTORY_SQL = _with("""
SELECT USER_ID, list(ITEM_ID ORDER BY rn) AS all_relevant_apps FROM cohort_numbered GROUP BY USER_ID
""")
RELEVANT_ITEMS_SQL = _with("SELECT * FROM relevant")
EVALUATION_CASES_SQL = _with("SELECT * FROM cases")
PREDICTIONS_WITH_TRUTH_SQL = _with("SELECT * FROM scored")
PRECISION_RECALL_AT_K_SQL = _with("SELECT USER_ID, method, hits, precision::DOUBLE AS precision, recall::DOUBLE AS recall FROM per_user")
EVALUATE_RECOMMENDER_SQL = _with("""
SELECT m.method, COUNT(p.USER_ID)::BIGINT AS users, AVG(p.precision)::DOUBLE AS mean_precision,
       AVG(p.recall)::DOUBLE AS mean_recall
FROM (VALUES ('model'), ('baseline')) m(method) LEFT JOIN per_user p ON p.method = m.method
GROUP BY m.method
""")
RETRAIN_RECOMMENDER_SQL = EVALUATE_RECOMMENDER_SQL
SERVE_RECOMMENDATION_REQUESTS_SQL = _with("""
, firsts AS (
  SELECT * FROM rec_requests QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1
),
valid AS (
  SELECT * FROM firsts
  WHERE NOT (COALESCE(top_n < 0, false))
    AND NOT (features IS NOT NULL AND (len(features) <> 3 OR len(list_filter(features, lambda x: x IS NULL)) > 0))
),
vectors AS (
  SELECT v.request_id, COALESCE(v.top_n, 6) AS n,
    CASE WHEN v.features IS NOT NULL THEN v.features[1] ELSE s.PRODUCT_CATEGORY_mapping END AS q0,
    CASE WHEN v.features IS NOT NULL THEN v.features[2] ELSE s.months_apps END AS q1,
    CASE WHEN v.features IS NOT NULL THEN v.features[3] ELSE s.months_linker END AS q2
  FROM valid v LEFT JOIN seeds s ON v.USER_ID = s.USER_ID
),
req_knn AS (
  SELECT v.request_id, v.n, p.ITEM_ID,
    row_number() OVER (PARTITION BY v.request_id ORDER BY ((p.p0 - v.q0) ** 2 + (p.p1 - v.q1) ** 2 + (p.p2 - v.q2) ** 2), p.ITEM_ID) AS neighbour_rank
  FROM vectors v CROSS JOIN points p
  WHERE v.q0 IS NOT NULL AND v.q1 IS NOT NULL AND v.q2 IS NOT NULL
  QUALIFY neighbour_rank <= 25
)
SELECT request_id, rank, ITEM_ID FROM (
  SELECT request_id, n, ITEM_ID, row_number() OVER (PARTITION BY request_id ORDER BY MIN(neighbour_rank))::BIGINT AS rank
  FROM req_knn GROUP BY request_id, n, ITEM_ID
) WHERE rank <= n
""")
EXPERIENCE_TIER_COUNTS_SQL = _with("""
SELECT tier, COUNT(DISTINCT USER_ID)::BIGINT AS users, COUNT(*)::BIGINT AS rows,
       COUNT(*) FILTER (WHERE app_created_date IS NULL AND ITEM_ID IS NOT NULL)::BIGINT AS uncatalogued_rows
FROM features GROUP BY tier
""")
RECOMMEND_FOR_USERS_SQL = _with("""
SELECT USER_ID, rank, ITEM_ID FROM seed_ranked
WHERE rank <= 6 AND USER_ID IN (SELECT USER_ID FROM rec_requests WHERE USER_ID IS NOT NULL AND USER_ID <> '')
""")
RECOMMEND_FOR_VECTORS_SQL = _with("""
, sent AS (
  SELECT DISTINCT features[1] AS q0, features[2] AS q1, features[3] AS q2 FROM rec_requests
  WHERE features IS NOT NULL AND len(features) = 3 AND len(list_filter(features, lambda x: x IS NULL)) = 0
    AND NOT COALESCE(top_n < 0, false)
),
vec_knn AS (
  SELECT s.q0, s.q1, s.q2, p.ITEM_ID,
    row_number() OVER (PARTITION BY s.q0, s.q1, s.q2 ORDER BY ((p.p0 - s.q0) ** 2 + (p.p1 - s.q1) ** 2 + (p.p2 - s.q2) ** 2), p.ITEM_ID) AS neighbour_rank
  FROM sent s CROSS JOIN points p
  QUALIFY neighbour_rank <= 25
)
SELECT q0 AS PRODUCT_CATEGORY_mapping, q1 AS months_apps, q2 AS months_linker, rank, ITEM_ID FROM (
  SELECT q0, q1, q2, ITEM_ID, row_number() OVER (PARTITION BY q0, q1, q2 ORDER BY MIN(neighbour_rank))::BIGINT AS rank
  FROM vec_knn GROUP BY q0, q1, q2, ITEM_ID
) WHERE rank <= 6
""")
EVALUATION_SAMPLE_SQL = _with("SELECT * FROM first_cases")
PER_VERTICAL_RECOMMENDATIONS_SQL = _with("""
, pv_tags AS (SELECT * FROM user_tags WHERE VERTICALS IS NOT NULL AND VERTICALS <> ''),
pv_segment AS (
  SELECT i.USER_ID, i.ITEM_ID, i.SOURCE_FILE, i.INGESTED_AT, t.user_created_date, t.VERTICALS
  FROM clean_interactions i JOIN pv_tags t ON i.USER_ID = t.USER_ID
),
pv_breadth AS (
  SELECT VERTICALS, USER_ID, COUNT(DISTINCT ITEM_ID) AS count_per_user_app
  FROM pv_segment WHERE ITEM_ID IS NOT NULL GROUP BY VERTICALS, USER_ID
),
pv_rows AS (
  SELECT s.*, b.count_per_user_app, a.PRODUCT_CATEGORY, a.TIMESTAMP, a.app_created_date,
    (12 * (2022 - year(a.app_created_date)) + 11 - month(a.app_created_date))::BIGINT AS months_apps,
    (12 * (2022 - year(s.user_created_date)) + 11 - month(s.user_created_date))::BIGINT AS months_linker
  FROM pv_segment s
  LEFT JOIN pv_breadth b ON s.VERTICALS = b.VERTICALS AND s.USER_ID = b.USER_ID
  LEFT JOIN apps_dated a ON s.ITEM_ID = a.ITEM_ID
),
pv_codes AS (
  SELECT VERTICALS, PRODUCT_CATEGORY, (dense_rank() OVER (PARTITION BY VERTICALS ORDER BY PRODUCT_CATEGORY) - 1)::BIGINT AS code
  FROM (SELECT DISTINCT VERTICALS, PRODUCT_CATEGORY FROM pv_rows WHERE PRODUCT_CATEGORY IS NOT NULL)
),
pv_features AS (
  SELECT DISTINCT r.*, COALESCE(c.code, -1)::BIGINT AS PRODUCT_CATEGORY_mapping
  FROM pv_rows r LEFT JOIN pv_codes c ON r.VERTICALS = c.VERTICALS AND r.PRODUCT_CATEGORY = c.PRODUCT_CATEGORY
),
pv_points AS (
  SELECT VERTICALS, ITEM_ID, PRODUCT_CATEGORY_mapping AS p0, months_apps AS p1, months_linker AS p2 FROM pv_features
  WHERE count_per_user_app > 8 AND PRODUCT_CATEGORY_mapping IS NOT NULL AND months_apps IS NOT NULL AND months_linker IS NOT NULL
),
pv_big_enough AS (SELECT VERTICALS FROM pv_points GROUP BY VERTICALS HAVING COUNT(*) >= 25),
pv_seeds AS (
  SELECT VERTICALS, USER_ID, PRODUCT_CATEGORY_mapping, months_apps, months_linker FROM pv_features
  QUALIFY row_number() OVER (PARTITION BY VERTICALS, USER_ID ORDER BY app_created_date ASC NULLS LAST, ITEM_ID ASC NULLS LAST,
          months_linker ASC NULLS LAST, PRODUCT_CATEGORY_mapping ASC NULLS LAST, months_apps ASC NULLS LAST) = 1
),
pv_knn AS (
  SELECT s.VERTICALS, s.USER_ID, p.ITEM_ID,
    row_number() OVER (PARTITION BY s.VERTICALS, s.USER_ID ORDER BY
      ((p.p0 - s.PRODUCT_CATEGORY_mapping) ** 2 + (p.p1 - s.months_apps) ** 2 + (p.p2 - s.months_linker) ** 2), p.ITEM_ID) AS neighbour_rank
  FROM pv_seeds s JOIN pv_points p ON s.VERTICALS = p.VERTICALS
  WHERE s.VERTICALS IN (SELECT VERTICALS FROM pv_big_enough)
    AND s.PRODUCT_CATEGORY_mapping IS NOT NULL AND s.months_apps IS NOT NULL AND s.months_linker IS NOT NULL
  QUALIFY neighbour_rank <= 25
)
SELECT VERTICALS, USER_ID, rank, ITEM_ID FROM (
  SELECT VERTICALS, USER_ID, ITEM_ID,
         row_number() OVER (PARTITION BY VERTICALS, USER_ID ORDER BY MIN(neighbour_rank))::BIGINT AS rank
  FROM pv_knn GROUP BY VERTICALS, USER_ID, ITEM_ID
) WHERE rank <= 6
""")
FULL_RECOMMENDATION_LISTS_SQL = _with(f"""
, owned AS (SELECT DISTINCT USER_ID, ITEM_ID FROM clean_interactions WHERE USER_ID IS NOT NULL AND ITEM_ID IS NOT NULL),
tag_counts AS (
  SELECT t.VERTICALS, i.ITEM_ID, COUNT(*) AS count FROM clean_interactions i JOIN user_tags t ON i.USER_ID = t.USER_ID
  WHERE t.VERTICALS IS NOT NULL AND i.ITEM_ID IN (SELECT ITEM_ID FROM apps) GROUP BY t.VERTICALS, i.ITEM_ID
  QUALIFY row_number() OVER (PARTITION BY t.VERTICALS ORDER BY count DESC, i.ITEM_ID) <= 6
),
offers AS (
  SELECT USER_ID, ITEM_ID, 1 AS part, rank AS place FROM ({RECOMMEND_EXCLUDING_OWNED_SQL})
  UNION ALL
  SELECT t.USER_ID, c.ITEM_ID, 2, -c.count FROM user_tags t JOIN tag_counts c ON t.VERTICALS = c.VERTICALS
  UNION ALL
  SELECT u.USER_ID, p.ITEM_ID, 3, -p.count FROM users u
  CROSS JOIN (SELECT ITEM_ID, COUNT(*) AS count FROM clean_interactions WHERE ITEM_ID IN (SELECT ITEM_ID FROM apps) GROUP BY ITEM_ID) p
),
offered_first AS (
  SELECT o.* FROM offers o ANTI JOIN owned w ON o.USER_ID = w.USER_ID AND o.ITEM_ID = w.ITEM_ID
  QUALIFY row_number() OVER (PARTITION BY o.USER_ID, o.ITEM_ID ORDER BY part, place) = 1
)
SELECT USER_ID, row_number() OVER (PARTITION BY USER_ID ORDER BY part, place, ITEM_ID) AS rank, ITEM_ID,
       ['model', 'vertical', 'popular'][part] AS source
FROM offered_first QUALIFY rank <= 6
""")
TUNE_NEIGHBOURS_SQL = _with("""
, ks AS (SELECT unnest([25, 50, 100, 200, 400]) AS k),
ranked_points AS (
  SELECT c.USER_ID, p.ITEM_ID,
    row_number() OVER (PARTITION BY c.USER_ID ORDER BY
      ((p.p0 - c.PRODUCT_CATEGORY_mapping) ** 2 + (p.p1 - c.months_apps) ** 2 + (p.p2 - c.months_linker) ** 2), p.ITEM_ID) AS place
  FROM cases c CROSS JOIN points p
  WHERE c.PRODUCT_CATEGORY_mapping IS NOT NULL AND c.months_apps IS NOT NULL AND c.months_linker IS NOT NULL
),
k_lists AS (
  SELECT k, USER_ID, list(ITEM_ID) AS apps FROM (
    SELECT k, USER_ID, ITEM_ID, MIN(place) AS first FROM ranked_points JOIN ks ON place <= k GROUP BY k, USER_ID, ITEM_ID
    QUALIFY row_number() OVER (PARTITION BY k, USER_ID ORDER BY first) <= 6
  ) GROUP BY ALL
),
k_scores AS (
  SELECT ks.k, c.USER_ID, COALESCE(len(l.apps), 0) AS n, COALESCE(len(list_intersect(l.apps, c.relevant_apps)), 0) AS hits, len(c.relevant_apps) AS wanted
  FROM ks LEFT JOIN cases c ON TRUE LEFT JOIN k_lists l ON l.k = ks.k AND l.USER_ID = c.USER_ID
)
SELECT k, COUNT(USER_ID) AS users, AVG(CASE WHEN USER_ID IS NOT NULL THEN n END) AS mean_apps,
       AVG(CASE WHEN USER_ID IS NULL THEN NULL WHEN n = 0 THEN 0 ELSE hits / n END) AS mean_precision,
       AVG(CASE WHEN USER_ID IS NULL THEN NULL WHEN wanted = 0 THEN 0 ELSE hits / wanted END) AS mean_recall
FROM k_scores WHERE k <= (SELECT COUNT(*) FROM points) GROUP BY k
""")
_EARLIER = "(SELECT * FROM interactions WHERE INGESTED_AT < TIMESTAMPTZ '2022-10-15 00:00:00+00')"
MODEL_DRIFT_SQL = f"""
WITH before AS ({RECOMMEND_ALL_USERS_SQL.replace("FROM interactions", "FROM " + _EARLIER)}),
after AS ({RECOMMEND_ALL_USERS_SQL}),
shares AS (
  SELECT ITEM_ID, (SELECT COUNT(*) FROM before b WHERE b.ITEM_ID = a.ITEM_ID) / (SELECT COUNT(*) FROM before) AS share_before,
         (SELECT COUNT(*) FROM after b WHERE b.ITEM_ID = a.ITEM_ID) / (SELECT COUNT(*) FROM after) AS share_after
  FROM (SELECT DISTINCT ITEM_ID FROM apps) a
)
SELECT *, share_after - share_before AS change FROM shares
"""
