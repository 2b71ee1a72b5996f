"""Photo, training, critic-score, video and upload jobs agree with their DuckDB statements."""

import os

import pytest

from sparkveil.plans import photos, photos_sql, training, training_sql, uploads, uploads_sql, video, video_sql
from tests.oracle import assert_same_rows

CASES = [
    (photos.list_photo_folder, photos_sql.LIST_PHOTO_FOLDER_SQL),
    (photos.name_redacted_outputs, photos_sql.NAME_REDACTED_OUTPUTS_SQL),
    (photos.rerun_output_guard, photos_sql.RERUN_OUTPUT_GUARD_SQL),
    (photos.duplicate_photo_files, photos_sql.DUPLICATE_PHOTO_FILES_SQL),
    (training.batch_adversarial_loss, training_sql.BATCH_ADVERSARIAL_LOSS_SQL),
    (training.epoch_loss_summary, training_sql.EPOCH_LOSS_SUMMARY_SQL),
    (training.critic_score_quality, training_sql.CRITIC_SCORE_QUALITY_SQL),
    (training.epoch_sample_sheets, training_sql.EPOCH_SAMPLE_SHEETS_SQL),
    (training.training_folder_summary, training_sql.TRAINING_FOLDER_SUMMARY_SQL),
    (video.probe_clips, video_sql.PROBE_CLIPS_SQL),
    (video.clip_frame_gaps, video_sql.CLIP_FRAME_GAPS_SQL),
    (video.sequence_clip_frames, video_sql.SEQUENCE_CLIP_FRAMES_SQL),
    (video.frame_face_audit, video_sql.FRAME_FACE_AUDIT_SQL),
    (video.write_clip_videos, video_sql.WRITE_CLIP_VIDEOS_SQL),
    (video.late_frame_report, video_sql.LATE_FRAME_REPORT_SQL),
    (uploads.latest_upload_per_path, uploads_sql.LATEST_UPLOAD_PER_PATH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, statement):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data), data, statement)
