"""Listing analytics against their SQL statement of the same result."""

import pytest

from tallyfs.plans import storage as P
from tests.sql_check import assert_same

CASES = [
    (P.directory_usage, P.DIRECTORY_USAGE_SQL),
    (P.owner_usage, P.OWNER_USAGE_SQL),
    (P.storage_footprint, P.STORAGE_FOOTPRINT_SQL),
    (P.small_file_directories, P.SMALL_FILE_DIRECTORIES_SQL),
    (P.world_writable_entries, P.WORLD_WRITABLE_SQL),
    (P.empty_directories, P.EMPTY_DIRECTORIES_SQL),
    (P.files_by_extension, P.FILES_BY_EXTENSION_SQL),
    (P.files_by_modified_month, P.FILES_BY_MONTH_SQL),
    (P.symlink_resolution, P.SYMLINK_RESOLUTION_SQL),
    (P.replication_mismatch, P.REPLICATION_MISMATCH_SQL),
    (P.leftover_entries, P.LEFTOVER_ENTRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
