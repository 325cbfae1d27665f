"""A hand-worked fixture, loaded from raw CSV text, against expected rows.

The rows are made up for the test: an idle customer, a reused property id,
ids and postcodes that look numeric, a quoted comment with doubled quotes, a
deal with an unknown buyer and home, and a survey of an unknown deal.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from estate_analytics.operators import gold, kpis, quality, silver
from estate_analytics.operators.comments import comment_word_frequencies
from estate_analytics.plans import refresh

AS_OF = dt.date(2024, 3, 31)

RAW = {
    "customers": """customer_id,full_name,email,signup_date,region,source_channel
c1,Customer One,c1@example.com,2023-01-01,London,Website
c2,Customer Two,c2@example.com,2023-02-01,Scotland,Referral
c3,Customer Three,c3@example.com,2023-03-01,London,Estate Agent
""",
    "homes": """property_id,address,postcode,property_type,valuation,region
00123,"1 High St, Apt 2",01234,Flat,200000.00,London
12e34,2 Low Rd,54321,Detached,600000.50,Scotland
77777,3 Mid Way,11111,Terraced,300000.00,London
77777,4 End Ln,22222,Flat,400000.00,London
""",
    "deals": """transaction_id,customer_id,property_id,solicitor_name,status,start_date,completion_date,current_stage,updated_at
t1,c1,00123,Sol A,Completed,2024-01-31,2024-03-01,N/A,2024-03-01T10:00:00.000000Z
t2,c1,12e34,Sol A,Abandoned,2024-01-10,N/A,Survey,2024-01-20T10:00:00.000000Z
t3,c2,12e34,Sol B,Completed,2024-02-01,2024-02-11,N/A,2024-02-11T10:00:00.000000Z
t4,c2,77777,Sol B,Abandoned,2024-02-15,N/A,Search,2024-02-20T10:00:00.000000Z
t5,c9,99999,Sol B,Started,2024-03-01,N/A,N/A,2024-03-01T10:00:00.000000Z
""",
    "csat": """survey_id,transaction_id,survey_date,score,comment,received_at
s1,t1,2024-03-02,5,"Said ""great"", twice",2024-03-02T12:00:00.000000Z
s2,t1,2024-03-03,3,Fine,2024-03-03T12:00:00.000000Z
s3,t3,2024-02-05,4,Good,2024-02-05T12:00:00.000000Z
s4,t9,2024-03-05,1,Orphan,2024-03-05T12:00:00.000000Z
""",
}


@pytest.fixture(scope="module")
def bronze(spark):
    root = tempfile.mkdtemp(prefix="estate-golden-")
    for name, text in RAW.items():
        os.makedirs(f"{root}/raw/{name}")
        with open(f"{root}/raw/{name}/part-0.csv", "w", encoding="utf-8") as f:
            f.write(text)
    counts = dict(refresh.raw_to_bronze(spark, f"{root}/raw", f"{root}/bronze").collect())
    assert counts == {"customers": 3, "homes": 4, "deals": 5, "csat": 4}
    return {name: spark.read.parquet(f"{root}/bronze/{name}.parquet") for name in RAW}


def _rows(df, cols=None):
    return spark_rows(df.select(*(cols or df.columns)))


def test_bronze_keeps_text_ids_and_quotes(bronze):
    ids = {r[0] for r in bronze["homes"].select("property_id").collect()}
    assert ids == {"00123", "12e34", "77777"}
    assert "01234" in {r[0] for r in bronze["homes"].select("postcode").collect()}
    comments = {r[0] for r in bronze["csat"].select("comment").collect()}
    assert 'Said "great", twice' in comments


def test_detail_tables(bronze):
    b = bronze
    ct = silver.customer_transactions(b["deals"], b["customers"], b["homes"])
    pt = silver.property_transactions(b["deals"], b["homes"], b["customers"])
    assert ct.count() == pt.count() == 6
    t5 = ct.where(F.col("transaction_id") == "t5").first()
    assert t5["customer_id"] is None and t5["property_id"] is None and t5["completion_date"] is None
    assert pt.where(F.col("transaction_id") == "t5").first()["completion_date"] == "N/A"
    fb = silver.customer_feedback(b["csat"], b["deals"], b["customers"])
    assert fb.count() == 4
    orphan = fb.where(F.col("feedback") == "Orphan").first()
    assert orphan["customer_id"] is None and orphan["transaction_id"] is None


def test_summaries(bronze):
    b = bronze
    summary = silver.customer_summary(b["customers"], b["csat"], b["deals"], b["homes"])
    assert_same_rows(
        _rows(summary, ["customer_id", "num_feedbacks", "avg_feedback_score", "num_transactions", "total_spent", "avg_spent"]),
        [("c1", 2, 4.0, 2, 800000.5, 400000.25), ("c2", 1, 4.0, 3, 1300000.5, 433333.5), ("c3", 0, 0.0, 0, 0.0, 0.0)],
    )
    assert_same_rows(
        _rows(silver.property_summary(b["homes"])),
        [("London", "Flat", 2, 300000.0, 200000.0, 400000.0), ("London", "Terraced", 1, 300000.0, 300000.0, 300000.0),
         ("Scotland", "Detached", 1, 600000.5, 600000.5, 600000.5)],
    )
    assert_same_rows(
        _rows(silver.transaction_summary(b["deals"], b["homes"])),
        [("Detached", "Abandoned", 1, 600000.5, 600000.5), ("Detached", "Completed", 1, 600000.5, 600000.5),
         ("Flat", "Abandoned", 1, 400000.0, 400000.0), ("Flat", "Completed", 1, 200000.0, 200000.0),
         ("Terraced", "Abandoned", 1, 300000.0, 300000.0), (None, "Started", 1, None, None)],
    )


def test_gold_tables(bronze):
    b = bronze
    facts = silver.transaction_facts(b["deals"], b["homes"])
    assert_same_rows(
        _rows(gold.monthly_completed_kpis(facts)),
        [("Flat", "London", "2024-01", 1, 200000.0, 200000.0, 200000.0, 200000.0),
         ("Detached", "Scotland", "2024-02", 1, 600000.5, 600000.5, 600000.5, 600000.5)],
    )
    assert_same_rows(
        _rows(gold.revenue_summary_monthly_prop(facts)),
        [("Flat", "2024-01", 1, 200000.0, 200000.0), ("Detached", "2024-02", 1, 600000.5, 600000.5)],
    )
    third = 100.0 / 3
    assert_same_rows(
        _rows(gold.csat_prop_kpi(b["csat"], b["deals"], b["customers"], b["homes"], "customer")),
        [("Detached", 3, 4.0, 1, third), ("Flat", 3, 4.0, 1, third), ("Terraced", 1, 4.0, 0, 0.0), (None, 1, 1.0, 0, 0.0)],
    )
    assert_same_rows(
        _rows(gold.csat_prop_kpi(b["csat"], b["deals"], b["customers"], b["homes"], "transaction")),
        [("Detached", 1, 4.0, 0, 0.0), ("Flat", 2, 4.0, 1, 50.0), (None, 1, 1.0, 0, 0.0)],
    )
    ct = silver.customer_transactions(b["deals"], b["customers"], b["homes"])
    assert_same_rows(
        _rows(gold.abandoned_properties(ct, b["homes"])),
        [("Detached", "12e34", "2024-01", 1, 600000.5), ("Flat", "77777", "2024-02", 2, 350000.0),
         ("Terraced", "77777", "2024-02", 2, 350000.0)],
    )


def test_kpis(spark, bronze):
    b = bronze
    facts = silver.transaction_facts(b["deals"], b["homes"])
    assert_same_rows(_rows(kpis.time_to_completion(facts)),
                     [("Flat", "London", 1, 30.0, 30, 30), ("Detached", "Scotland", 1, 10.0, 10, 10)])
    assert_same_rows(_rows(kpis.drop_off_rate(b["deals"])),
                     [("2024-01", 2, 1, 50.0), ("2024-02", 2, 1, 50.0), ("2024-03", 1, 0, 0.0)])
    assert_same_rows(_rows(kpis.csat_by_region(b["csat"], b["deals"], b["customers"])),
                     [("London", 2, 4.0, 1, 50.0), ("Scotland", 1, 4.0, 0, 0.0), (None, 1, 1.0, 0, 0.0)])
    no_teams = spark.createDataFrame([], "solicitor_name string, team string")
    assert_same_rows(_rows(kpis.csat_by_team(b["csat"], b["deals"], b["customers"], no_teams)),
                     [("Sol A", 2, 4.0, 1, 50.0), ("Sol B", 1, 4.0, 0, 0.0), (None, 1, 1.0, 0, 0.0)])
    assert_same_rows(_rows(kpis.solicitor_performance(b["deals"], b["csat"], b["customers"])),
                     [("Sol A", 2, 1, 1, 50.0, 30.0, 4.0), ("Sol B", 3, 1, 1, 100.0 / 3, 10.0, 4.0)])
    assert_same_rows(_rows(kpis.stage_bottlenecks(b["deals"], as_of=AS_OF)), [("N/A", 1, 30.0, 30)])


def test_freshness_and_audit(bronze):
    b = bronze
    fresh = quality.data_freshness(
        {"customers": (b["customers"], "signup_date"), "deals": (b["deals"], "start_date"),
         "csat": (b["csat"], "survey_date")},
        as_of=AS_OF, max_age_days=28,
    )
    assert_same_rows(_rows(fresh), [("customers", dt.date(2023, 3, 1), 396, True),
                                    ("deals", dt.date(2024, 3, 1), 30, True),
                                    ("csat", dt.date(2024, 3, 5), 26, False)])
    partial = b["csat"].where(F.col("survey_id") != "s4")
    assert_same_rows(_rows(quality.ingestion_audit({"csat": (b["csat"], partial)})),
                     [("csat", 4, 3, 1, 0, False)])


def test_words_are_found_before_they_are_lower_cased(spark):
    row = ("s1", "t1", 5, "\u0130stanbul can't wait. WAIT, wait")
    csat = spark.createDataFrame([row], "survey_id string, transaction_id string, score int, comment string")
    found = {r["word"]: (r["num_occurrences"], r["num_comments"]) for r in comment_word_frequencies(csat).collect()}
    assert found == {"i\u0307stanbul": (1, 1), "can't": (1, 1), "wait": (3, 1)}
