"""Member and visit jobs agree row for row with their DuckDB statements."""

import pytest

from sparkveil.plans import members
from sparkveil.plans import members_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (members.effective_mask_policy, sql.EFFECTIVE_MASK_POLICY_SQL),
    (members.mask_policy_rejects, sql.MASK_POLICY_REJECTS_SQL),
    (members.roster_value_text, sql.ROSTER_VALUE_TEXT_SQL),
    (members.mask_roster_names, sql.MASK_ROSTER_NAMES_SQL),
    (members.hash_member_numbers, sql.HASH_MEMBER_NUMBERS_SQL),
    (members.masked_value_leaks, sql.MASKED_VALUE_LEAKS_SQL),
    (members.mask_collision_groups, sql.MASK_COLLISION_GROUPS_SQL),
    (members.token_linkage_check, sql.TOKEN_LINKAGE_CHECK_SQL),
    (members.free_text_phone_leak_report, sql.FREE_TEXT_PHONE_LEAKS_SQL),
    (members.merge_member_tables, sql.MERGE_MEMBER_TABLES_SQL),
    (members.merge_members_nulls_apart, sql.MERGE_MEMBERS_NULLS_APART_SQL),
    (members.merge_key_profile, sql.MERGE_KEY_PROFILE_SQL),
    (members.merge_row_provenance, sql.MERGE_ROW_PROVENANCE_SQL),
    (members.merge_and_release_members, sql.MERGE_AND_RELEASE_MEMBERS_SQL),
    (members.export_roster_csv, sql.EXPORT_ROSTER_CSV_SQL),
    (members.duplicate_visit_rows, sql.DUPLICATE_VISIT_ROWS_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf_small, job, statement):
    assert_same_rows(job(spark, sf_small), sf_small, statement)


@pytest.mark.parametrize("job,statement", CASES[:10], ids=[c[0].__name__ for c in CASES[:10]])
def test_job_matches_sql_on_odd_rows(spark, job, statement):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(job(spark, odd), odd, statement)
