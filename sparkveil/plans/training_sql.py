"""DuckDB statements stating what the critic-score and training-folder jobs return."""

_BCE = """
b AS (SELECT *, CASE WHEN profile = 'A' THEN 0.9 ELSE 1.0 END AS r,
        CASE WHEN score > 0 THEN greatest(ln(score), -100) ELSE -100 END AS lp,
        CASE WHEN score < 1 THEN greatest(ln(1 - score), -100) ELSE -100 END AS lq
      FROM (SELECT DISTINCT * FROM critic_scores)),
losses AS (
  SELECT run_id, epoch, batch_no,
    avg(CASE WHEN phase = 'real' AND score IS NOT NULL THEN -(r * lp + (1 - r) * lq) END)
      + avg(CASE WHEN phase = 'fake_d' AND score IS NOT NULL THEN -lq END) AS loss_d,
    avg(CASE WHEN phase = 'fake_g' AND score IS NOT NULL THEN -(r * lp + (1 - r) * lq) END) AS loss_g,
    count(*) FILTER (WHERE score IS NULL) AS null_scores
  FROM b GROUP BY run_id, epoch, batch_no)"""

BATCH_ADVERSARIAL_LOSS_SQL = f"WITH {_BCE} SELECT * FROM losses"

EPOCH_LOSS_SUMMARY_SQL = f"""
WITH {_BCE}
SELECT run_id, epoch, count(*) AS batches, avg(loss_d) AS mean_loss_d, avg(loss_g) AS mean_loss_g,
  arg_max_null(loss_d, batch_no) AS last_loss_d, arg_max_null(loss_g, batch_no) AS last_loss_g
FROM losses GROUP BY run_id, epoch
"""

CRITIC_SCORE_QUALITY_SQL = """
SELECT run_id, phase, count(*) AS rows, count(*) - count(DISTINCT score_id) AS repeated_rows,
  count(*) FILTER (WHERE score IS NULL) AS null_scores,
  count(*) FILTER (WHERE score < 0 OR score > 1) AS out_of_range,
  count(*) FILTER (WHERE score = 0 OR score = 1) AS saturated
FROM critic_scores GROUP BY run_id, phase
"""

EPOCH_SAMPLE_SHEETS_SQL = """
WITH f AS (SELECT * FROM critic_scores WHERE epoch % 10 = 0 AND phase = 'fake_g'),
lb AS (SELECT run_id, epoch, max(batch_no) AS b FROM f GROUP BY run_id, epoch),
s AS (SELECT DISTINCT f.run_id, f.epoch, f.profile, f.sample_id FROM f
      JOIN lb ON f.run_id = lb.run_id AND f.epoch = lb.epoch AND f.batch_no = lb.b),
t AS (SELECT run_id, epoch, max(profile) AS p, count(*) AS n FROM s GROUP BY run_id, epoch),
g AS (SELECT run_id, epoch, CASE WHEN p = 'B' THEN least(n, 25) ELSE n END AS tiles,
             CASE WHEN p = 'B' THEN 5 ELSE 8 END AS lim FROM t),
h AS (SELECT run_id, epoch, tiles, least(lim, tiles) AS per_row FROM g)
SELECT run_id, epoch, CAST(tiles AS INTEGER) AS tiles, CAST(per_row AS INTEGER) AS per_row,
  CAST(ceil(tiles / per_row) AS INTEGER) AS sheet_rows, CAST(per_row * 66 + 2 AS INTEGER) AS width,
  CAST(ceil(tiles / per_row) * 66 + 2 AS INTEGER) AS height
FROM h
"""

TRAINING_FOLDER_SUMMARY_SQL = """
WITH f AS (SELECT path, regexp_extract(path, '^[^/]+/[^/]+/(train|val)/[^/]+$', 1) AS split FROM photo_files),
a AS (SELECT *, lower(regexp_extract(path, '(\\.[^./]*)$', 1)) IN ('.png', '.jpg', '.jpeg') AS ok
      FROM f WHERE split <> '')
SELECT split, count(*) AS entries, count(*) FILTER (WHERE ok) AS accepted,
  coalesce((list(regexp_extract(path, '[^/]*$', 0) ORDER BY path) FILTER (WHERE ok))[1:5], []) AS sample_names
FROM a GROUP BY split
"""
