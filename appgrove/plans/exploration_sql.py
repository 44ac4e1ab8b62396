"""Reference SQL (DuckDB dialect) for the cleaning and exploration jobs.

Each constant states, over views named ``interactions``, ``users``, ``apps`` and
``rec_requests``, what the job of the same name returns. The tests run both and
compare the results as multisets.
"""

# Shared steps: cleaning, tag lists, the user join and the entertainment segment.
# DuckDB string literals keep backslashes, so '\\N' is the three-character null marker.
CLEANED_INPUTS_CTES = r"""
clean_interactions AS (
  SELECT USER_ID, ITEM_ID, SOURCE_FILE, INGESTED_AT FROM interactions
  WHERE ITEM_ID IS NULL OR ITEM_ID <> '\\N'
),
clean_users AS (
  SELECT USER_ID,
         CASE WHEN VERTICALS IS NULL OR VERTICALS = '' THEN []::VARCHAR[]
              ELSE string_split(VERTICALS, '|') END AS VERTICALS,
         CASE WHEN regexp_full_match(TIMESTAMP, '-?[0-9]+')
              THEN make_timestamp(TRY_CAST(TIMESTAMP AS BIGINT) * 1000000) END AS user_created_date
  FROM users WHERE TIMESTAMP IS NULL OR TIMESTAMP <> '\\N'
),
user_tags AS (
  SELECT USER_ID, user_created_date,
         unnest(CASE WHEN len(VERTICALS) = 0 THEN [NULL]::VARCHAR[] ELSE VERTICALS END) AS VERTICALS
  FROM clean_users
),
joined AS (
  SELECT i.USER_ID, i.ITEM_ID, i.SOURCE_FILE, i.INGESTED_AT, t.user_created_date, t.VERTICALS
  FROM clean_interactions i LEFT JOIN user_tags t ON i.USER_ID = t.USER_ID
),
segment AS (SELECT * FROM joined WHERE VERTICALS = 'entertainment'),
segment_breadth AS (
  SELECT USER_ID, COUNT(DISTINCT ITEM_ID)::BIGINT AS count_per_user_app
  FROM segment WHERE ITEM_ID IS NOT NULL GROUP BY USER_ID
),
breadth_signup AS (
  SELECT b.USER_ID, b.count_per_user_app, u.user_created_date
  FROM segment_breadth b JOIN clean_users u ON b.USER_ID = u.USER_ID
),
popularity AS (
  SELECT ITEM_ID, COUNT(*)::BIGINT AS count FROM clean_interactions WHERE ITEM_ID IS NOT NULL GROUP BY ITEM_ID
),
pair_counts AS (
  SELECT ITEM_ID, USER_ID, COUNT(*)::BIGINT AS count_per_guest FROM clean_interactions
  WHERE ITEM_ID IS NOT NULL AND USER_ID IS NOT NULL GROUP BY ITEM_ID, USER_ID
),
inactive AS (
  SELECT DISTINCT USER_ID FROM users
  WHERE USER_ID NOT IN (SELECT USER_ID FROM clean_interactions WHERE USER_ID IS NOT NULL)
),
vertical_counts AS (
  SELECT VERTICALS, ITEM_ID, COUNT(*)::BIGINT AS count FROM joined
  WHERE VERTICALS IS NOT NULL AND ITEM_ID IS NOT NULL GROUP BY VERTICALS, ITEM_ID
)
"""


def _with(body: str) -> str:
    return "WITH " + CLEANED_INPUTS_CTES.strip() + "\n" + body.strip() + "\n"


SENTINEL_INTERACTIONS_SQL = r"""
SELECT USER_ID, ITEM_ID, SOURCE_FILE, INGESTED_AT FROM interactions WHERE ITEM_ID = '\\N'
"""
CLEAN_INTERACTIONS_SQL = _with("SELECT * FROM clean_interactions")
CLEAN_USERS_SQL = _with("SELECT USER_ID, VERTICALS, user_created_date FROM clean_users")
CREATION_DATES_SQL = """
SELECT ITEM_ID, PRODUCT_CATEGORY, TIMESTAMP, make_timestamp(TIMESTAMP * 1000000) AS app_created_date FROM apps
"""
SPLIT_VERTICALS_SQL = """
SELECT USER_ID, CASE WHEN VERTICALS IS NULL OR VERTICALS = '' THEN []::VARCHAR[]
                     ELSE string_split(VERTICALS, '|') END AS VERTICALS FROM users
"""
EXPLODE_VERTICALS_SQL = _with("SELECT USER_ID, user_created_date, VERTICALS FROM user_tags")
INTERACTIONS_WITH_USERS_SQL = _with("SELECT * FROM joined")
SEGMENT_INTERACTIONS_SQL = _with("SELECT * FROM segment")
LOOKUP_USERS_SQL = _with("""
SELECT * FROM clean_interactions
WHERE USER_ID IN (SELECT USER_ID FROM rec_requests WHERE USER_ID IS NOT NULL AND USER_ID <> '')
""")
USER_DISTINCT_HISTORY_SQL = _with("""
SELECT USER_ID, ITEM_ID, SOURCE_FILE, INGESTED_AT FROM (
  SELECT *, row_number() OVER (PARTITION BY USER_ID, ITEM_ID ORDER BY INGESTED_AT, SOURCE_FILE) AS rn
  FROM clean_interactions
  WHERE USER_ID IN (SELECT USER_ID FROM rec_requests WHERE USER_ID IS NOT NULL AND USER_ID <> '')
) WHERE rn = 1
""")
DISTINCT_USED_ITEMS_SQL = "SELECT DISTINCT ITEM_ID FROM interactions"
ITEM_POPULARITY_SQL = _with("SELECT * FROM popularity")
RANK_BY_COUNT_SQL = _with("""
SELECT row_number() OVER (ORDER BY count DESC, ITEM_ID ASC)::BIGINT AS rank, ITEM_ID, count FROM popularity
""")
USER_ITEM_COUNTS_SQL = _with("SELECT * FROM pair_counts")
ITEM_MEDIAN_USAGE_SQL = _with("""
SELECT ITEM_ID, quantile_cont(count_per_guest, 0.5)::DOUBLE AS median_usage FROM pair_counts GROUP BY ITEM_ID
""")
USER_BREADTH_SQL = _with("""
SELECT USER_ID, COUNT(DISTINCT ITEM_ID)::BIGINT AS breadth FROM clean_interactions
WHERE USER_ID IS NOT NULL AND ITEM_ID IS NOT NULL GROUP BY USER_ID
""")
USERS_PER_VERTICAL_SQL = _with("""
SELECT VERTICALS, COUNT(*)::BIGINT AS count FROM user_tags WHERE VERTICALS IS NOT NULL GROUP BY VERTICALS
""")
INTERACTIONS_PER_VERTICAL_SQL = _with("""
SELECT VERTICALS, COUNT(*)::BIGINT AS count FROM joined WHERE VERTICALS IS NOT NULL GROUP BY VERTICALS
""")
VERTICAL_ITEM_COUNTS_SQL = _with("SELECT * FROM vertical_counts")
VERTICAL_BREADTH_SQL = _with("""
SELECT VERTICALS, COUNT(DISTINCT ITEM_ID)::BIGINT AS breadth FROM joined
WHERE VERTICALS IS NOT NULL AND ITEM_ID IS NOT NULL GROUP BY VERTICALS
""")
INACTIVE_USERS_SQL = _with("SELECT USER_ID FROM inactive")
UNCATALOGUED_ITEMS_SQL = _with("""
SELECT ITEM_ID, COUNT(*)::BIGINT AS interactions, COUNT(DISTINCT USER_ID)::BIGINT AS users
FROM clean_interactions WHERE ITEM_ID IS NOT NULL AND ITEM_ID NOT IN (SELECT ITEM_ID FROM apps)
GROUP BY ITEM_ID
""")
COLD_START_RECOMMENDATIONS_SQL = _with("""
, top_apps AS (
  SELECT ITEM_ID, row_number() OVER (ORDER BY count DESC, ITEM_ID)::BIGINT AS rank
  FROM popularity WHERE ITEM_ID IN (SELECT ITEM_ID FROM apps)
  QUALIFY rank <= 6
)
SELECT i.USER_ID, t.rank, t.ITEM_ID FROM inactive i CROSS JOIN top_apps t
""")
GROWTH_HEADROOM_PER_VERTICAL_SQL = _with("""
, per_user AS (
  SELECT VERTICALS, USER_ID, COUNT(DISTINCT ITEM_ID) AS breadth FROM joined
  WHERE VERTICALS IS NOT NULL AND USER_ID IS NOT NULL AND ITEM_ID IS NOT NULL GROUP BY VERTICALS, USER_ID
)
SELECT VERTICALS, COUNT(*)::BIGINT AS users,
       quantile_cont(breadth, 0.5)::DOUBLE AS median_breadth,
       quantile_cont(breadth, 0.95)::DOUBLE AS p95_breadth,
       (quantile_cont(breadth, 0.95) - quantile_cont(breadth, 0.5))::DOUBLE AS headroom
FROM per_user GROUP BY VERTICALS
""")
TOP_ITEMS_PER_VERTICAL_SQL = _with("""
SELECT VERTICALS, row_number() OVER (PARTITION BY VERTICALS ORDER BY count DESC, ITEM_ID)::BIGINT AS rank, ITEM_ID, count
FROM vertical_counts WHERE ITEM_ID IN (SELECT ITEM_ID FROM apps)
QUALIFY rank <= 6
""")
SEGMENT_USER_ITEM_COUNTS_SQL = _with("""
SELECT USER_ID, ITEM_ID, COUNT(*)::BIGINT AS count_per_guest FROM segment
WHERE USER_ID IS NOT NULL AND ITEM_ID IS NOT NULL GROUP BY USER_ID, ITEM_ID
""")
SEGMENT_USER_BREADTH_SQL = _with("SELECT * FROM segment_breadth")
BREADTH_WITH_SIGNUP_SQL = _with("SELECT * FROM breadth_signup")
USERS_BY_SIGNUP_SQL = _with("""
SELECT row_number() OVER (ORDER BY user_created_date DESC NULLS LAST, USER_ID, count_per_user_app)::BIGINT AS rank,
       USER_ID, count_per_user_app, user_created_date
FROM breadth_signup
""")
SIGNUP_COHORTS_SQL = _with("""
SELECT *, CASE WHEN user_created_date < TIMESTAMP '2021-01-01' THEN 'before_2021' ELSE 'after_2022' END AS cohort
FROM breadth_signup
WHERE user_created_date < TIMESTAMP '2021-01-01' OR user_created_date > TIMESTAMP '2022-01-01'
""")
EXPERIENCED_USERS_SQL = _with("SELECT * FROM breadth_signup WHERE count_per_user_app >= 8")
NOVICE_USERS_SQL = _with("SELECT * FROM breadth_signup WHERE count_per_user_app <= 3")
ENGAGEMENT_SUMMARY_SQL = _with("""
, cohorts AS (
  SELECT *, CASE WHEN user_created_date < TIMESTAMP '2021-01-01' THEN 'before_2021' ELSE 'after_2022' END AS cohort
  FROM breadth_signup
  WHERE user_created_date < TIMESTAMP '2021-01-01' OR user_created_date > TIMESTAMP '2022-01-01'
),
medians AS (SELECT ITEM_ID, quantile_cont(count_per_guest, 0.5) AS m FROM pair_counts GROUP BY ITEM_ID),
breadth AS (
  SELECT USER_ID, COUNT(DISTINCT ITEM_ID) AS b FROM clean_interactions
  WHERE USER_ID IS NOT NULL AND ITEM_ID IS NOT NULL GROUP BY USER_ID
),
vbreadth AS (
  SELECT VERTICALS, COUNT(DISTINCT ITEM_ID) AS b FROM joined
  WHERE VERTICALS IS NOT NULL AND ITEM_ID IS NOT NULL GROUP BY VERTICALS
)
SELECT
  (SELECT COUNT(*) FROM (SELECT DISTINCT ITEM_ID FROM interactions))::BIGINT AS distinct_used_items,
  (SELECT COUNT(DISTINCT ITEM_ID) FROM apps)::BIGINT AS catalogue_items,
  (SELECT COUNT(DISTINCT USER_ID) FROM users)::BIGINT AS user_count,
  (SELECT COUNT(*) FROM inactive)::BIGINT AS inactive_users,
  (SELECT quantile_cont(m, 0.5) FROM medians)::DOUBLE AS median_item_usage,
  (SELECT quantile_cont(b, 0.5) FROM breadth)::DOUBLE AS median_breadth,
  (SELECT MAX(b) FROM breadth)::BIGINT AS max_breadth,
  (SELECT quantile_cont(b, 0.5) FROM vbreadth)::DOUBLE AS median_vertical_breadth,
  (SELECT quantile_cont(count_per_user_app, 0.5) FROM cohorts WHERE cohort = 'before_2021')::DOUBLE AS cohort_before_2021,
  (SELECT quantile_cont(count_per_user_app, 0.5) FROM cohorts WHERE cohort = 'after_2022')::DOUBLE AS cohort_after_2022,
  (SELECT quantile_cont(count_per_user_app, 0.95) FROM breadth_signup)::DOUBLE AS breadth_p95,
  (SELECT quantile_cont(count_per_user_app, 0.7) FROM breadth_signup)::DOUBLE AS breadth_p70,
  (SELECT quantile_cont(count_per_user_app, 0.5) FROM breadth_signup)::DOUBLE AS breadth_p50
""")
BREADTH_QUANTILES_SQL = _with("""
, q AS (
  SELECT quantile_cont(count_per_user_app, [0.5, 0.7, 0.95]) AS v FROM breadth_signup HAVING COUNT(*) > 0
)
SELECT unnest([0.5, 0.7, 0.95])::DOUBLE AS quantile, unnest(v)::DOUBLE AS value FROM q
""")
SCAN_INTERACTIONS_SQL = "SELECT * FROM interactions"
SCAN_USERS_SQL = "SELECT * FROM users"
SCAN_ITEMS_SQL = "SELECT * FROM apps"
RELATED_APPS_SQL = _with("""
, used AS (SELECT DISTINCT USER_ID, ITEM_ID FROM clean_interactions WHERE USER_ID IS NOT NULL AND ITEM_ID IS NOT NULL),
each_app AS (SELECT ITEM_ID, COUNT(*) AS users FROM used GROUP BY ITEM_ID)
SELECT item_a, item_b, a.users AS users_a, b.users AS users_b, users_both,
       users_both * (SELECT COUNT(DISTINCT USER_ID) FROM used)::DOUBLE / (a.users * b.users) AS lift
FROM (SELECT x.ITEM_ID AS item_a, y.ITEM_ID AS item_b, COUNT(*) AS users_both
      FROM used x JOIN used y ON x.USER_ID = y.USER_ID AND x.ITEM_ID < y.ITEM_ID GROUP BY ALL) p
JOIN each_app a ON a.ITEM_ID = item_a JOIN each_app b ON b.ITEM_ID = item_b
""")
AUDIT_EXPORTS_SQL = r"""
SELECT SOURCE_FILE, COUNT(*) AS row_count,
       COUNT(*) FILTER (INGESTED_AT > first_load) AS reloaded,
       COUNT(*) FILTER (ITEM_ID = '\\N') AS sentinel_items,
       COUNT(*) FILTER (ITEM_ID IS NULL) AS null_items,
       COUNT(*) FILTER (ITEM_ID <> '\\N' AND ITEM_ID NOT IN (SELECT ITEM_ID FROM apps WHERE ITEM_ID IS NOT NULL)) AS unknown_items,
       COUNT(*) FILTER (USER_ID IS NULL) AS null_users,
       COUNT(*) FILTER (USER_ID NOT IN (SELECT USER_ID FROM users WHERE USER_ID IS NOT NULL)) AS unknown_users
FROM (SELECT *, MIN(INGESTED_AT) OVER (PARTITION BY SOURCE_FILE) AS first_load FROM interactions)
GROUP BY SOURCE_FILE
"""
