"""Repair and compaction of the versioned log, and tables that are replaced as a whole."""

import pytest

from jobfold.operators import versions
from jobfold.operators.validation import raw_log_validation
from jobfold.plans import maintenance


def rows(df, *without):
    return sorted(map(str, df.drop(*without).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair_keeps_current_versions_and_history(spark, sf0001, tmp_path, folder):
    data = sf0001.replace("sf0.001", folder)
    raw = spark.read.parquet(f"{data}/raw_vacancies.parquet")
    repaired = maintenance.raw_log_repair(spark, data, str(tmp_path)).select(*versions.RAW_COLUMNS)
    assert rows(versions.current_versions(repaired), "load_month") == rows(versions.current_versions(raw), "load_month")
    assert rows(versions.scd2_history(repaired)) == rows(versions.scd2_history(raw))
    assert rows(versions.repaired_log(repaired)) == rows(repaired)
    assert repaired.count() == repaired.select("source", "link", "version", "sign").distinct().count()
    left = {r.rule for r in raw_log_validation(repaired).select("rule").distinct().collect()}
    assert not left & {"orphan_cancel", "replayed", "version_conflict", "bad_sign", "bad_month"}
