"""DuckDB statements stating what the member and visit jobs return.

Each runs over views named after the tables and is used by the test suite to check
the Spark jobs row for row.
"""

#: Valid rules: exact method label, exact column of a known table.
_VALID_RULES = """
valid AS (
  SELECT r.* FROM mask_rules r
  JOIN (SELECT 'member_roster' AS t, column_name AS c FROM (DESCRIBE member_roster)
        UNION ALL SELECT 'visit_log', column_name FROM (DESCRIBE visit_log)) k
    ON r.table_name = k.t AND r.column_name = k.c
  WHERE r.method IN ('None', 'Replace with **', 'Replace with ***', 'SHA-256 Encrypt')
)"""

EFFECTIVE_MASK_POLICY_SQL = f"""
WITH {_VALID_RULES}
SELECT table_name, column_name, method, rule_id FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY set_at DESC, rule_id DESC) AS rn
  FROM valid) WHERE rn = 1
"""

MASK_POLICY_REJECTS_SQL = """
WITH cols AS (SELECT 'member_roster' AS t, column_name AS c FROM (DESCRIBE member_roster)
              UNION ALL SELECT 'visit_log', column_name FROM (DESCRIBE visit_log))
SELECT rule_id, table_name, column_name, method,
  CASE WHEN table_name NOT IN ('member_roster', 'visit_log') THEN 'unknown_table'
       WHEN NOT EXISTS (SELECT 1 FROM cols WHERE t = table_name AND c = column_name) THEN 'unknown_column'
       ELSE 'unknown_method' END AS reason
FROM mask_rules
WHERE table_name NOT IN ('member_roster', 'visit_log')
   OR NOT EXISTS (SELECT 1 FROM cols WHERE t = table_name AND c = column_name)
   OR method NOT IN ('None', 'Replace with **', 'Replace with ***', 'SHA-256 Encrypt')
"""

ROSTER_VALUE_TEXT_SQL = """
SELECT record_id,
  coalesce(member_no, 'nan') AS member_no, coalesce(name, 'nan') AS name, coalesce(phone, 'nan') AS phone,
  coalesce(CAST(age AS VARCHAR), 'nan') AS age, coalesce(CAST(balance AS VARCHAR), 'nan') AS balance,
  coalesce(CASE WHEN is_member THEN 'True' WHEN NOT is_member THEN 'False' END, 'nan') AS is_member,
  coalesce(joined, 'nan') AS joined, coalesce(note, 'nan') AS note,
  coalesce(CASE WHEN epoch_us(updated_at) % 1000000 = 0 THEN strftime(updated_at, '%Y-%m-%d %H:%M:%S')
                ELSE strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') END, 'nan') AS updated_at
FROM member_roster
"""

MASK_ROSTER_NAMES_SQL = """
SELECT record_id, substr(coalesce(name, 'nan'), 1, 2) || '**' AS mask2, substr(coalesce(name, 'nan'), 1, 3) || '**' AS mask3
FROM member_roster
"""

HASH_MEMBER_NUMBERS_SQL = """
SELECT 'roster' AS source, record_id AS row_id, sha256('password' || coalesce(member_no, 'nan')) AS token FROM member_roster
UNION ALL
SELECT 'visit', visit_id, sha256('password' || coalesce(member_no, 'nan')) FROM visit_log
"""

MASK_COLLISION_GROUPS_SQL = """
SELECT substr(coalesce(name, 'nan'), 1, 3) || '**' AS masked, count(DISTINCT name) AS distinct_names, count(*) AS rows
FROM member_roster GROUP BY 1
"""

TOKEN_LINKAGE_CHECK_SQL = """
WITH l AS (SELECT member_no AS k, sha256('password' || coalesce(member_no, 'nan')) AS t FROM member_roster),
     r AS (SELECT member_no AS k, sha256('password' || coalesce(member_no, 'nan')) AS t FROM visit_log),
     c AS (SELECT count(*) AS n FROM l JOIN r ON l.k IS NOT DISTINCT FROM r.k),
     h AS (SELECT count(*) AS n FROM l JOIN r ON l.t = r.t),
     x AS (SELECT count(*) AS n FROM l JOIN r ON (l.t = r.t) <> (l.k IS NOT DISTINCT FROM r.k))
SELECT c.n AS clear_pairs, h.n AS token_pairs, x.n AS mismatched_pairs FROM c, h, x
"""

FREE_TEXT_PHONE_LEAKS_SQL = """
WITH t AS (
  SELECT 'roster' AS source, record_id AS row_id, note AS txt FROM member_roster
  UNION ALL SELECT DISTINCT 'visit', visit_id, memo FROM visit_log),
runs AS (SELECT source, row_id, unnest(string_split_regex(txt, '[^0-9]+')) AS run FROM t WHERE txt IS NOT NULL)
SELECT source, row_id, CAST(count(*) AS INTEGER) AS hits FROM runs
WHERE regexp_full_match(run, '010[0-9]{8}') GROUP BY source, row_id
"""

_MERGE_COLUMNS = """coalesce(r.member_no, v.member_no) AS member_no, r.record_id, r.name AS name_x, r.phone, r.age,
  r.balance, r.is_member, r.joined, r.note, r.updated_at, v.visit_id, v.name AS name_y, v.visited_at, v.logged_at,
  v.site, v.channel, v.amount, v.memo"""

MERGE_MEMBER_TABLES_SQL = f"""
SELECT {_MERGE_COLUMNS}
FROM member_roster r FULL JOIN visit_log v ON r.member_no IS NOT DISTINCT FROM v.member_no
"""

MERGE_MEMBERS_NULLS_APART_SQL = f"""
SELECT {_MERGE_COLUMNS}
FROM member_roster r FULL JOIN visit_log v ON r.member_no = v.member_no
"""

_KEY_COUNTS = """
kc AS (
  SELECT coalesce(l.k, r.k) AS member_no, coalesce(l.n, 0) AS left_rows, coalesce(r.n, 0) AS right_rows
  FROM (SELECT member_no AS k, count(*) AS n FROM member_roster GROUP BY 1) l
  FULL JOIN (SELECT member_no AS k, count(*) AS n FROM visit_log GROUP BY 1) r ON l.k IS NOT DISTINCT FROM r.k)"""

MERGE_KEY_PROFILE_SQL = f"""
WITH {_KEY_COUNTS},
m AS (SELECT *, CASE WHEN left_rows > 0 AND right_rows > 0 THEN left_rows * right_rows
                     ELSE left_rows + right_rows END AS merged_rows FROM kc)
SELECT member_no, left_rows, right_rows, merged_rows, merged_rows / sum(merged_rows) OVER () AS share FROM m
"""

MERGE_ROW_PROVENANCE_SQL = """
WITH j AS (
  SELECT r.record_id IS NOT NULL AS has_l, v.visit_id IS NOT NULL AS has_v, coalesce(r.member_no, v.member_no) AS k
  FROM member_roster r FULL JOIN visit_log v ON r.member_no IS NOT DISTINCT FROM v.member_no)
SELECT CASE WHEN has_l AND has_v AND k IS NULL THEN 'null_pair' WHEN has_l AND has_v THEN 'both'
            WHEN has_l THEN 'left_only' ELSE 'right_only' END AS origin,
       count(*) AS rows, count(DISTINCT coalesce(k, chr(0) || 'null')) AS keys
FROM j GROUP BY 1
"""

MERGE_AND_RELEASE_MEMBERS_SQL = """
SELECT sha256('password' || coalesce(coalesce(r.member_no, v.member_no), 'nan')) AS member_no, r.record_id,
  substr(coalesce(r.name, 'nan'), 1, 2) || '**' AS name_x, v.visit_id,
  substr(coalesce(v.name, 'nan'), 1, 2) || '**' AS name_y, v.amount
FROM member_roster r FULL JOIN visit_log v ON r.member_no IS NOT DISTINCT FROM v.member_no
"""

EXPORT_ROSTER_CSV_SQL = """
SELECT CAST(record_id AS VARCHAR) AS record_id, nullif(member_no, '') AS member_no, nullif(name, '') AS name,
  nullif(phone, '') AS phone, CAST(age AS VARCHAR) AS age, CAST(balance AS VARCHAR) AS balance,
  CASE WHEN is_member THEN 'True' WHEN NOT is_member THEN 'False' END AS is_member,
  nullif(joined, '') AS joined, nullif(note, '') AS note,
  CASE WHEN epoch_us(updated_at) % 1000000 = 0 THEN strftime(updated_at, '%Y-%m-%d %H:%M:%S')
       ELSE strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f') END AS updated_at
FROM member_roster
"""

DUPLICATE_VISIT_ROWS_SQL = """
SELECT visit_id, count(*) AS copies,
  count(DISTINCT (member_no, name, visited_at, logged_at, site, channel, amount, memo)) = 1 AS identical
FROM visit_log GROUP BY visit_id HAVING count(*) > 1
"""

MASKED_VALUE_LEAKS_SQL = f"""
WITH {_VALID_RULES},
eff AS (SELECT column_name, method FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY set_at DESC, rule_id DESC) AS rn
  FROM valid WHERE table_name = 'member_roster') WHERE rn = 1),
vals AS (
  SELECT record_id, 'member_no' AS c, member_no AS v FROM member_roster
  UNION ALL SELECT record_id, 'name', name FROM member_roster
  UNION ALL SELECT record_id, 'phone', phone FROM member_roster
  UNION ALL SELECT record_id, 'age', CAST(age AS VARCHAR) FROM member_roster
  UNION ALL SELECT record_id, 'balance', CAST(balance AS VARCHAR) FROM member_roster
  UNION ALL SELECT record_id, 'is_member', CASE WHEN is_member THEN 'True' WHEN NOT is_member THEN 'False' END
            FROM member_roster
  UNION ALL SELECT record_id, 'joined', joined FROM member_roster
  UNION ALL SELECT record_id, 'note', note FROM member_roster),
k AS (SELECT column_name, CASE method WHEN 'Replace with **' THEN 2 ELSE 3 END AS kept FROM eff
      WHERE method IN ('Replace with **', 'Replace with ***'))
SELECT v.record_id, v.c AS column_name, CAST(k.kept AS INTEGER) AS kept, CAST(length(v.v) AS INTEGER) AS value_chars
FROM vals v JOIN k ON k.column_name = v.c
WHERE v.v IS NOT NULL AND length(v.v) <= k.kept
"""
