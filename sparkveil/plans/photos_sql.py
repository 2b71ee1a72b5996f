"""DuckDB statements stating what the photo listing and naming jobs return."""

_NAME = "regexp_extract(path, '[^/]*$', 0)"
_EXT = f"lower(regexp_extract({_NAME}, '(\\.[^.]*)$', 1))"
_STEM = f"regexp_replace({_NAME}, '\\.[^.]*$', '')"
_FOLDER = "regexp_extract(path, '^(.*)/[^/]*$', 1)"

LIST_PHOTO_FOLDER_SQL = f"""
SELECT file_id, {_FOLDER} AS folder, {_NAME} AS name, {_EXT} AS ext,
  {_EXT} IN ('.png', '.jpg', '.jpeg', '.bmp', '.gif') AS listed_a,
  {_EXT} IN ('.png', '.jpg', '.jpeg') AS listed_b
FROM photo_files
"""

NAME_REDACTED_OUTPUTS_SQL = f"""
SELECT file_id, regexp_replace(regexp_replace(path, '^photos/', 'redacted/'), '(\\.[^./]*)$', '-deiden\\1') AS output_path
FROM photo_files
WHERE {_EXT} IN ('.png', '.jpg', '.jpeg', '.bmp', '.gif') AND NOT ends_with({_STEM}, '-deiden')
"""

RERUN_OUTPUT_GUARD_SQL = f"""
WITH o AS (SELECT file_id, path, regexp_replace(path, '-deiden(\\.[^./]*)?$', '\\1') AS source_path
           FROM photo_files WHERE ends_with({_STEM}, '-deiden'))
SELECT o.file_id, o.path, o.source_path, (SELECT min(p.file_id) FROM photo_files p WHERE p.path = o.source_path) AS source_file_id
FROM o
"""

DUPLICATE_PHOTO_FILES_SQL = f"""
WITH f AS (SELECT file_id, content, list_contains(string_split({_FOLDER}, '/'), 'train') AS tr,
                  list_contains(string_split({_FOLDER}, '/'), 'val') AS va
           FROM photo_files WHERE octet_length(content) > 0),
g AS (SELECT content, min(file_id) AS first_file_id, count(*) AS copies, bool_or(tr) AND bool_or(va) AS cross_split
      FROM f GROUP BY content HAVING count(*) > 1)
SELECT f.file_id, g.first_file_id, g.copies, g.cross_split FROM f JOIN g ON f.content = g.content
"""
