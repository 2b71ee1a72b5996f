"""DuckDB statements stating what the clip and frame jobs return (brute force over frame numbers)."""

_STOPS = """
k AS (SELECT clip_id, frame_no, bool_or(octet_length(data) = 0) AS empty, count(*) AS copies,
             min(arrived_at) AS arrived_at, min(captured_at) AS captured_at
      FROM clip_frames GROUP BY clip_id, frame_no),
m AS (SELECT c.clip_id, (SELECT max(frame_no) FROM k WHERE k.clip_id = c.clip_id) AS max_frame FROM clips c),
g AS (SELECT clip_id, unnest(range(0, coalesce(max_frame, -1) + 2)) AS x FROM m),
stop AS (SELECT g.clip_id, min(g.x) AS first_stop FROM g
         WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.clip_id = g.clip_id AND k.frame_no = g.x AND NOT k.empty)
         GROUP BY g.clip_id)"""

PROBE_CLIPS_SQL = f"""
WITH {_STOPS}
SELECT c.clip_id, CAST(trunc(c.fps_exact) AS INTEGER) AS fps, c.fps_exact, c.width, c.height, c.declared_frames,
  s.first_stop AS readable_frames, (SELECT count(*) FROM k WHERE k.clip_id = c.clip_id) AS stored_frames,
  c.declared_frames <> s.first_stop AS count_mismatch
FROM clips c JOIN stop s ON s.clip_id = c.clip_id
"""

CLIP_FRAME_GAPS_SQL = f"""
WITH {_STOPS}
SELECT m.clip_id, m.max_frame,
  coalesce(m.max_frame + 1 - (SELECT count(*) FROM k WHERE k.clip_id = m.clip_id), 0) AS missing,
  (SELECT count(*) FROM k WHERE k.clip_id = m.clip_id AND k.empty) AS empty,
  coalesce((SELECT sum(copies - 1) FROM k WHERE k.clip_id = m.clip_id), 0) AS repeated_rows,
  s.first_stop,
  (SELECT count(*) FROM k WHERE k.clip_id = m.clip_id AND NOT k.empty AND k.frame_no > s.first_stop) AS lost_after_stop
FROM m JOIN stop s ON s.clip_id = m.clip_id
"""

WRITE_CLIP_VIDEOS_SQL = f"""
WITH {_STOPS}
SELECT c.clip_id, s.first_stop AS frames_written, CAST(0 AS BIGINT) AS first_frame, s.first_stop - 1 AS last_frame,
  CAST(trunc(c.fps_exact) AS INTEGER) AS fps, s.first_stop / c.fps_exact AS duration_s, true AS in_order
FROM clips c JOIN stop s ON s.clip_id = c.clip_id WHERE s.first_stop > 0
"""

LATE_FRAME_REPORT_SQL = """
WITH k AS (SELECT clip_id, frame_no, (epoch_us(min(arrived_at)) - epoch_us(min(captured_at))) / 1e6 AS delay
           FROM clip_frames GROUP BY clip_id, frame_no)
SELECT clip_id, count(*) AS frames, count(*) FILTER (WHERE delay > 60) AS late_frames, max(delay) AS max_delay_s,
  list_sort(list(delay))[CAST((count(*) + 1) // 2 AS BIGINT)] AS median_delay_s
FROM k GROUP BY clip_id
"""

SEQUENCE_CLIP_FRAMES_SQL = f"""
WITH {_STOPS},
f AS (SELECT DISTINCT clip_id, frame_no, captured_at, data FROM clip_frames)
SELECT f.clip_id, f.frame_no, f.captured_at, CAST(octet_length(f.data) AS BIGINT) AS bytes,
  CAST(list_sum(list_transform(range(octet_length(f.data)),
       lambda i: CAST('0x' || substr(hex(f.data), CAST(2 * i + 1 AS INTEGER), 2) AS INTEGER) * (i + 1))) AS BIGINT)
    AS checksum
FROM f JOIN stop s ON s.clip_id = f.clip_id
WHERE f.frame_no >= 0 AND f.frame_no < s.first_stop
"""

FRAME_FACE_AUDIT_SQL = """
WITH k AS (SELECT clip_id, frame_no, bool_or(octet_length(data) = 0) AS empty FROM clip_frames GROUP BY clip_id, frame_no),
m AS (SELECT clip_id, max(frame_no) AS max_frame FROM k GROUP BY clip_id),
g AS (SELECT clip_id, unnest(range(0, max_frame + 2)) AS x FROM m),
stop AS (SELECT g.clip_id, min(g.x) AS first_stop FROM g
         WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.clip_id = g.clip_id AND k.frame_no = g.x AND NOT k.empty)
         GROUP BY g.clip_id),
bx AS (SELECT b.clip_id, b.frame_no, c.width AS wd, c.height AS ht,
         CASE b.detector WHEN 'hog' THEN trunc(b.coords[4]) WHEN 'haar' THEN trunc(b.coords[1])
                         WHEN 'mtcnn' THEN trunc(b.coords[1]) END AS x,
         CASE b.detector WHEN 'hog' THEN trunc(b.coords[1]) WHEN 'haar' THEN trunc(b.coords[2])
                         WHEN 'mtcnn' THEN trunc(b.coords[2]) END AS y,
         CASE b.detector WHEN 'haar' THEN trunc(b.coords[3]) WHEN 'mtcnn' THEN trunc(b.coords[3]) - trunc(b.coords[1])
                         WHEN 'hog' THEN trunc(b.coords[2]) - trunc(b.coords[4]) END AS w,
         CASE b.detector WHEN 'haar' THEN trunc(b.coords[4]) WHEN 'mtcnn' THEN trunc(b.coords[4]) - trunc(b.coords[2])
                         WHEN 'hog' THEN trunc(b.coords[3]) - trunc(b.coords[1]) END AS h
       FROM face_boxes b JOIN clips c ON c.clip_id = b.clip_id),
faced AS (SELECT DISTINCT clip_id, frame_no FROM bx
          WHERE least(wd, x + w) - greatest(0, x) > 0 AND least(ht, y + h) - greatest(0, y) > 0),
fl AS (SELECT k.clip_id, k.frame_no,
         EXISTS (SELECT 1 FROM faced f WHERE f.clip_id = k.clip_id AND f.frame_no = k.frame_no) AS has_face
       FROM k JOIN stop s ON s.clip_id = k.clip_id WHERE k.frame_no < s.first_stop),
gaps AS (SELECT clip_id, frame_no - lag(frame_no) OVER (PARTITION BY clip_id ORDER BY frame_no) - 1 AS gap
         FROM fl WHERE has_face)
SELECT c.clip_id, count(fl.frame_no) AS frames, count(*) FILTER (WHERE fl.has_face) AS frames_with_faces,
  CAST(coalesce((SELECT sum(gap) FROM gaps WHERE gaps.clip_id = c.clip_id), 0) AS BIGINT) AS gap_frames,
  CAST(coalesce((SELECT max(gap) FROM gaps WHERE gaps.clip_id = c.clip_id), 0) AS BIGINT) AS longest_gap
FROM clips c LEFT JOIN fl ON fl.clip_id = c.clip_id GROUP BY c.clip_id
"""
