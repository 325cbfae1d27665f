"""Pseudonymised copies and extracts with changed columns."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest

from compare import assert_same_rows, spark_rows
from estate_analytics.plans import extracts, jobs, pseudonyms
from estate_analytics.schemas import ALL_TABLES
from estate_analytics.sources.tables import read_table

KEY = b"a made-up key for the test only"


def test_copy_hides_people_and_keeps_the_figures(spark, odd, tmp_path):
    copy = str(tmp_path)
    pseudonyms.pseudonymised_copy(spark, odd, copy, KEY)
    for name in ALL_TABLES:
        old, new = read_table(spark, odd, name), spark.read.parquet(f"{copy}/{name}.parquet")
        assert new.dtypes == old.dtypes and new.count() == old.count()
        for column in set(old.columns) & set(pseudonyms.REPLACED):
            before = {r[0] for r in old.select(column).distinct().collect()}
            after = {r[0] for r in new.select(column).distinct().collect()}
            blank = {v for v in before if v is None or not v.strip()}
            assert len(after) == len(before) and before & after == blank
    assert read_table(spark, copy, "csat").where("comment IS NOT NULL").count() == 0
    for job in (jobs.monthly_completed_kpis, jobs.csat_by_region, jobs.repeat_buyers):
        columns = [c for c in job(spark, odd).columns if c not in pseudonyms.REPLACED]
        assert_same_rows(spark_rows(job(spark, copy).select(*columns)), spark_rows(job(spark, odd).select(*columns)))


def test_pseudonyms_are_keyed_hashes(spark):
    row = spark.createDataFrame([("Ånn",)], "email string")
    expected = hmac.new(KEY, "email\0Ånn".encode(), hashlib.sha256).hexdigest()[:32]
    assert row.select(pseudonyms.pseudonym("email", KEY)).first()[0] == expected
    with pytest.raises(ValueError):
        pseudonyms.pseudonym("email", b"short")


def test_a_file_with_another_header_is_refused(spark, tmp_path):
    for k, names in enumerate(("transaction_id string, status string", "status string, transaction_id string")):
        part = spark.createDataFrame([("a", "b")], names)
        part.coalesce(1).write.option("header", "true").mode("append").csv(f"{tmp_path}/in")
    with pytest.raises(Exception, match="header"):
        extracts.load_changed_extracts(spark, {"x": f"{tmp_path}/in"}, "deals", f"{tmp_path}/out")
