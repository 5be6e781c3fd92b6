"""Expected results of the roster jobs as SQL, for checking the Spark jobs.

Each constant is a complete query over views named after the input tables
(``labelled_passengers``, ``unlabelled_passengers``, ``title_map``).  They
state what the jobs in ``steerage.plans.roster_tables`` return, in the SQL
dialect of DuckDB, and the tests compare both.
"""

# White space as Python's str.strip() sees it, as an RE2 character class.
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


# Current version of every passenger, stacked, NaN as NULL.
ROSTER_CTE = """
WITH lab AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC) AS rn
    FROM labelled_passengers) WHERE rn = 1
), unl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC) AS rn
    FROM unlabelled_passengers) WHERE rn = 1
), roster AS (
  SELECT passenger_id, TRUE AS is_train, survived, pclass, name, sex,
         CASE WHEN isnan(age) THEN NULL ELSE age END AS age, sibsp, parch, ticket,
         CASE WHEN isnan(fare) THEN NULL ELSE fare END AS fare, cabin, embarked,
         timezone('UTC', booked_at) AS booked_at, timezone('UTC', recorded_at) AS recorded_at
  FROM lab
  UNION ALL
  SELECT passenger_id, FALSE, CAST(NULL AS INTEGER), pclass, name, sex,
         CASE WHEN isnan(age) THEN NULL ELSE age END, sibsp, parch, ticket,
         CASE WHEN isnan(fare) THEN NULL ELSE fare END, cabin, embarked,
         timezone('UTC', booked_at), timezone('UTC', recorded_at)
  FROM unl
)"""

# Row-local features, the title class, and the travel-group key.
DERIVED_CTE = ROSTER_CTE + f""", derived AS (
  SELECT r.*,
    NULLIF({_strip("regexp_extract(name, ',\\s*([^.]+)\\.', 1)")}, '') AS title,
    {_strip("split_part(name, ',', 1)")} AS surname,
    regexp_extract(coalesce(ticket, ''), '(\\p{{Nd}}*)\\p{{Nd}}$', 1) AS stem,
    {_strip("regexp_replace(ticket, '\\p{Nd}', '', 'g')")} AS ticket_prefix,
    coalesce(nullif(substr(cabin, 1, 1), ''), 'U') AS deck,
    CAST(coalesce(sex = 'male', false) AS INTEGER) AS sex_male,
    CAST(cabin IS NOT NULL AS INTEGER) AS has_cabin,
    CAST(sibsp + parch + 1 AS INTEGER) AS family_size,
    coalesce(embarked, 'S') AS embarked_filled
  FROM roster r
), titled AS (
  SELECT d.*, coalesce(m.title_class, 'Rare') AS title_class,
    CAST(coalesce(d.family_size = 1, false) AS INTEGER) AS is_alone,
    d.surname || '-' || CAST(d.pclass AS VARCHAR) || '-' || d.stem AS group_id
  FROM derived d LEFT JOIN title_map m ON d.title = m.raw_title
)"""

# Imputed age and fare, ticket counts, the cohort flag and the bins.
FEATURE_CTE = DERIVED_CTE + """, age_med AS (
  SELECT title_class, median(age) AS median_age, count(age) AS known_ages
  FROM titled GROUP BY title_class
), fare_med AS (
  SELECT median(fare) AS m FROM roster
), tick AS (
  SELECT ticket, count(*) AS n FROM roster WHERE ticket IS NOT NULL GROUP BY ticket
), imputed AS (
  SELECT t.*, coalesce(t.age, a.median_age) AS age_imp,
         coalesce(t.fare, (SELECT m FROM fare_med)) AS fare_imp, k.n AS ticket_group
  FROM titled t
  LEFT JOIN age_med a ON t.title_class = a.title_class
  LEFT JOIN tick k ON t.ticket = k.ticket
), feat AS (
  SELECT *, fare_imp / ticket_group AS fare_per,
    coalesce(sex = 'female', false) OR coalesce(age_imp < 16, false) AS wc,
    CASE WHEN family_size > 0 AND family_size <= 1 THEN 'alone'
         WHEN family_size > 1 AND family_size <= 4 THEN 'small'
         WHEN family_size > 4 AND family_size <= 20 THEN 'large' END AS family_bin,
    CASE WHEN age_imp > 0 AND age_imp <= 12 THEN 'child'
         WHEN age_imp > 12 AND age_imp <= 18 THEN 'teen'
         WHEN age_imp > 18 AND age_imp <= 35 THEN 'adult'
         WHEN age_imp > 35 AND age_imp <= 60 THEN 'mid'
         WHEN age_imp > 60 AND age_imp <= 200 THEN 'senior' END AS age_bin
  FROM imputed
), onehot AS (
  SELECT *,
    CAST(embarked_filled = 'Q' AS INTEGER) AS embarked_q,
    CAST(embarked_filled = 'S' AS INTEGER) AS embarked_s,
    CAST(title_class = 'Miss' AS INTEGER) AS title_miss,
    CAST(title_class = 'Mr' AS INTEGER) AS title_mr,
    CAST(title_class = 'Mrs' AS INTEGER) AS title_mrs,
    CAST(title_class = 'Rare' AS INTEGER) AS title_rare,
    CAST(deck = 'B' AS INTEGER) AS deck_b, CAST(deck = 'C' AS INTEGER) AS deck_c,
    CAST(deck = 'D' AS INTEGER) AS deck_d, CAST(deck = 'E' AS INTEGER) AS deck_e,
    CAST(deck = 'F' AS INTEGER) AS deck_f, CAST(deck = 'G' AS INTEGER) AS deck_g,
    CAST(deck = 'U' AS INTEGER) AS deck_u,
    CAST(coalesce(family_bin = 'small', false) AS INTEGER) AS family_bin_small,
    CAST(coalesce(family_bin = 'large', false) AS INTEGER) AS family_bin_large,
    CAST(coalesce(age_bin = 'teen', false) AS INTEGER) AS age_bin_teen,
    CAST(coalesce(age_bin = 'adult', false) AS INTEGER) AS age_bin_adult,
    CAST(coalesce(age_bin = 'mid', false) AS INTEGER) AS age_bin_mid,
    CAST(coalesce(age_bin = 'senior', false) AS INTEGER) AS age_bin_senior
  FROM feat
)"""

COMBINED_ROSTER_SQL = ROSTER_CTE + """
SELECT * FROM roster"""

PASSENGER_LATEST_VERSION_SQL = """
SELECT passenger_id, survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin,
       embarked, timezone('UTC', booked_at) AS booked_at, timezone('UTC', recorded_at) AS recorded_at
FROM (SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY recorded_at DESC) AS rn
      FROM labelled_passengers) WHERE rn = 1"""

TITLE_EXTRACT_SQL = DERIVED_CTE + "\nSELECT passenger_id, title FROM titled"
TITLE_NORMALIZE_SQL = DERIVED_CTE + "\nSELECT passenger_id, title_class FROM titled"
SURNAME_EXTRACT_SQL = DERIVED_CTE + "\nSELECT passenger_id, surname FROM titled"
CABIN_DECK_SQL = DERIVED_CTE + "\nSELECT passenger_id, deck FROM titled"
TICKET_PREFIX_SQL = DERIVED_CTE + "\nSELECT passenger_id, ticket_prefix FROM titled"
TICKET_STEM_SQL = DERIVED_CTE + "\nSELECT passenger_id, stem FROM titled"
FAMILY_GROUP_KEY_SQL = DERIVED_CTE + "\nSELECT passenger_id, group_id FROM titled"
SEX_FLAG_SQL = DERIVED_CTE + "\nSELECT passenger_id, sex_male FROM titled"
CABIN_PRESENCE_FLAG_SQL = DERIVED_CTE + "\nSELECT passenger_id, has_cabin FROM titled"
EMBARKED_FILL_SQL = DERIVED_CTE + "\nSELECT passenger_id, embarked_filled AS embarked FROM titled"
FAMILY_SIZE_SQL = DERIVED_CTE + "\nSELECT passenger_id, family_size FROM titled"
IS_ALONE_FLAG_SQL = DERIVED_CTE + "\nSELECT passenger_id, is_alone FROM titled"
FAMILY_SIZE_BINS_SQL = FEATURE_CTE + "\nSELECT passenger_id, family_bin FROM feat"
AGE_BINS_SQL = FEATURE_CTE + "\nSELECT passenger_id, age_bin FROM feat"
WOMEN_CHILDREN_FLAG_SQL = FEATURE_CTE + "\nSELECT passenger_id, wc FROM feat"
WOMEN_CHILDREN_FILTER_SQL = FEATURE_CTE + \
    "\nSELECT passenger_id, is_train, group_id FROM feat WHERE wc"
TICKET_GROUP_SIZE_SQL = FEATURE_CTE + "\nSELECT passenger_id, ticket_group FROM feat"
FARE_PER_MEMBER_SQL = FEATURE_CTE + "\nSELECT passenger_id, fare_per FROM feat"
FARE_MEDIAN_IMPUTE_SQL = FEATURE_CTE + "\nSELECT passenger_id, fare_imp AS fare FROM feat"
TITLE_AGE_MEDIANS_SQL = FEATURE_CTE + \
    "\nSELECT title_class, median_age, known_ages FROM age_med"
TITLE_AGE_IMPUTE_SQL = FEATURE_CTE + "\nSELECT passenger_id, age_imp AS age FROM feat"
AGE_IMPUTE_FROM_REFERENCE_SQL = DERIVED_CTE + """, ref_med AS (
  SELECT title_class, median(age) AS m FROM titled
  WHERE is_train AND survived IS NOT NULL GROUP BY title_class
)
SELECT t.passenger_id, coalesce(t.age, r.m) AS age
FROM titled t LEFT JOIN ref_med r ON t.title_class = r.title_class"""

ONE_HOT_EMBARKED_TITLE_SQL = FEATURE_CTE + """
SELECT passenger_id, embarked_q, embarked_s, title_miss, title_mr, title_mrs, title_rare
FROM onehot"""
ONE_HOT_DECK_SQL = FEATURE_CTE + """
SELECT passenger_id, deck_b, deck_c, deck_d, deck_e, deck_f, deck_g, deck_u FROM onehot"""
ONE_HOT_BINS_SQL = FEATURE_CTE + """
SELECT passenger_id, family_bin_small, family_bin_large, age_bin_teen, age_bin_adult,
       age_bin_mid, age_bin_senior FROM onehot"""

FEATURES_BASIC_SQL = FEATURE_CTE + """
SELECT passenger_id, is_train, survived, pclass, sex_male, age_imp AS age, fare_imp AS fare,
       family_size, is_alone, has_cabin, embarked_q, embarked_s, title_miss, title_mr,
       title_mrs, title_rare
FROM onehot"""

_TICKET_COLUMNS = """pclass, sex_male, age_imp AS age, fare_per, family_size, is_alone,
       has_cabin, ticket_group, embarked_q, embarked_s, title_miss, title_mr, title_mrs,
       title_rare, deck_b, deck_c, deck_d, deck_e, deck_f, deck_g, deck_u"""

FEATURES_TICKET_SQL = FEATURE_CTE + f"""
SELECT passenger_id, is_train, survived, {_TICKET_COLUMNS}
FROM onehot"""

FEATURES_BINNED_SQL = FEATURE_CTE + f"""
SELECT passenger_id, is_train, survived, {_TICKET_COLUMNS},
       family_bin_small, family_bin_large, age_bin_teen, age_bin_adult, age_bin_mid,
       age_bin_senior
FROM onehot"""

GROUP_LABEL_STATS_SQL = FEATURE_CTE + """
SELECT group_id, avg(survived) AS survival_rate, count(*) AS members
FROM feat
WHERE is_train AND survived IS NOT NULL AND wc AND group_id IS NOT NULL
GROUP BY group_id"""

PASSENGER_QUARANTINE_SQL = DERIVED_CTE + """
SELECT passenger_id, is_train, reason FROM (
  SELECT passenger_id, is_train, 'missing_title' AS reason FROM titled WHERE title IS NULL
  UNION ALL
  SELECT passenger_id, is_train, 'unknown_title' FROM titled
  WHERE title IS NOT NULL AND title NOT IN (SELECT raw_title FROM title_map)
  UNION ALL
  SELECT passenger_id, is_train, 'bad_sex' FROM titled
  WHERE sex IS NULL OR sex NOT IN ('male', 'female')
  UNION ALL
  SELECT passenger_id, is_train, 'bad_class' FROM titled
  WHERE pclass IS NULL OR pclass NOT IN (1, 2, 3)
  UNION ALL
  SELECT passenger_id, is_train, 'bad_port' FROM titled
  WHERE embarked IS NOT NULL AND embarked NOT IN ('S', 'C', 'Q')
  UNION ALL
  SELECT passenger_id, is_train, 'missing_label' FROM titled WHERE is_train AND survived IS NULL
  UNION ALL
  SELECT passenger_id, is_train, 'bad_label' FROM titled
  WHERE survived IS NOT NULL AND survived NOT IN (0, 1)
)"""
